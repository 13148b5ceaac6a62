"""Several extracts appended into one staging table and merged as one batch.

Files are bound by cleaned name, so reordered files land in the right
columns.  The batch is judged as if it were one file: a key that is new in
two files, or that two files would both update, refuses the whole load.
Any chosen file that cannot be staged, or whose column set differs from
the others', refuses it too, and so does a chosen file that is missing
or meant for another table.  A refused load leaves the target unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landmerge.operators import classify as cl
from landmerge.operators.merge import apply_changes, conform
from landmerge.plans import status
from landmerge.plans.landing import Landing
from landmerge.plans.load import LoadSession, write_dml_records

BATCH_ID = 0


def load_appended(lz: Landing, file_ids: Sequence[int] | None = None) -> DataFrame:
    spec = lz.spec
    spark = lz.target.sparkSession
    if file_ids is None:
        files = lz.file_blockers.where(F.col("target_table") == spec.table)
    else:
        lz = lz.only(list(file_ids))
        files = lz.file_blockers
    layout = F.array(*[(F.col(f"pos_{c}") > 0) for c in spec.names])
    verdict = files.select("file_id", "blockers", layout.alias("_layout")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.size("blockers") > 0).alias("bad_files"),
        F.count_distinct("_layout").alias("layouts"),
    ).collect()[0]
    sess = LoadSession.start(lz, "append")
    staged = lz.staged.join(files.select("file_id"), "file_id", "left_semi")
    table = sess.staging.append(staged)
    found_all = file_ids is None or verdict["n_files"] == len(set(file_ids))
    ok = found_all and verdict["n_files"] > 0 and verdict["bad_files"] == 0 and verdict["layouts"] == 1
    if ok:
        batch = table.withColumn("file_id", F.lit(BATCH_ID).cast("bigint"))
        classified = cl.classify(batch, sess.target.read(), spec)
        facts = status.row_facts(classified, spec).first()
        ok = not (facts and facts["row_problems"])
    if ok:
        changes = classified.where(F.col("action").isin(cl.INSERT, cl.UPDATE))
        updated, inserted = (facts["update_rows"], facts["insert_rows"]) if facts else (0, 0)
        counts = spark.createDataFrame([(spec.table, updated, inserted)], "Table STRING, UpdatedRows BIGINT, InsertedRows BIGINT")
        sess.target.publish(apply_changes(conform(sess.target.read(), spec), changes, spec))
        write_dml_records(spark, sess.logs, counts)
    sess.staging.drop()
    return sess.target.read()
