"""Jobs over one folder of landing tables: each takes (spark, folder) and returns a DataFrame.

The folder holds ``landed_files``, ``extract_lines``, ``target_columns``
and the target (``contacts``) as Parquet.  Jobs that store anything
(staging, published targets, logs, rewritten files) do it in a fresh run
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landmerge.plans import history, merges, reports
from landmerge.plans.arrivals import apply_arrivals
from landmerge.plans.landing import Landing
from landmerge.plans.load import AuditLogs, LoadSession, log_skipped, run_records_for_all, write_dml_records
from landmerge.plans.replay import replay
from landmerge.sources import store
from landmerge.sources.partitioned import YearlyTable
from landmerge.spec import LoadError

TARGET = "contacts"
#: Cleaned names of the columns that extracts have come to bring beside the target's.
DRIFTED_COLUMNS = ("source_system", "phone", "column3", "prfr")


def _lz(spark: SparkSession, folder: str, file_id: int | None = None) -> Landing:
    """The landing zone, or the part of it that one file makes up."""
    zone = Landing.open(spark, folder, TARGET)
    return zone if file_id is None else zone.only([file_id])


# ----------------------------------------------------------------- headers and records


def header_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.header_inventory(_lz(spark, folder))


def clean_headers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.clean_headers(_lz(spark, folder))


def header_name_problems(spark: SparkSession, folder: str) -> DataFrame:
    return reports.header_name_problems(_lz(spark, folder))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.schema_drift_report(_lz(spark, folder))


def validate_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return reports.validate_landing_files(_lz(spark, folder))


def read_csv_extract(spark: SparkSession, folder: str) -> DataFrame:
    return reports.read_csv_extract(_lz(spark, folder))


def read_tsv_extract(spark: SparkSession, folder: str) -> DataFrame:
    return reports.read_tsv_extract(_lz(spark, folder))


def strip_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.strip_quotes(_lz(spark, folder))


def ragged_records(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ragged_records(_lz(spark, folder))


def tsv_unsafe_values(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tsv_unsafe_values(_lz(spark, folder))


def read_landing_zone(spark: SparkSession, folder: str, logs: AuditLogs | None = None) -> DataFrame:
    """Every value of the target's files; an error record in ``logs`` for each file that is skipped."""
    lz = _lz(spark, folder)
    values = reports.read_landing_zone(lz)
    log_skipped(spark, logs or AuditLogs.under(store.new_run_folder(spark, "read")), reports.skipped_files(lz))
    return values


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_records(_lz(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return reports.redelivered_files(_lz(spark, folder))


# ----------------------------------------------------------------- staging


def _staging(spark: SparkSession) -> store.StagingTable:
    return store.StagingTable(store.Catalog.create(spark, store.new_run_folder(spark, "stage")), TARGET)


def stage_extract(spark: SparkSession, folder: str, file_id: int = 1) -> DataFrame:
    """Stage one file into the target's staging table (replacing it) and read it back."""
    lz = _lz(spark, folder, file_id)
    fmt = lz.headers.where(F.col("file_id") == file_id).select("fmt").collect()
    if not fmt:
        raise LoadError(f"file {file_id} is not in the landing zone", ["missing_file"])
    if fmt[0]["fmt"] is None:
        raise LoadError(f"file {file_id} has an unsupported extension", ["unsupported_extension"])
    return _staging(spark).replace(reports.stage_rows_for_any_target(lz))


def stage_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append every target extract, bound by name, into one staging table and read it back."""
    lz = _lz(spark, folder)
    return _staging(spark).append(reports.stage_rows_for_target(lz))


def align_by_name(spark: SparkSession, folder: str, extra: str = "error") -> DataFrame:
    return reports.align_by_name(_lz(spark, folder), extra)


def filter_numeric_keys(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filter_numeric_keys(_lz(spark, folder))


def rejected_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rejected_key_rows(_lz(spark, folder))


def cast_key(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cast_key(_lz(spark, folder))


def parse_version(spark: SparkSession, folder: str) -> DataFrame:
    return reports.parse_version(_lz(spark, folder))


def invalid_version_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.invalid_version_rows(_lz(spark, folder))


# ----------------------------------------------------------------- classification and checks


def classify_extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.classify_extract_rows(_lz(spark, folder))


def changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.changed_rows(_lz(spark, folder))


def new_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.new_rows(_lz(spark, folder))


def version_regressions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.version_regressions(_lz(spark, folder))


def null_version_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.null_version_blocks(_lz(spark, folder))


def ignored_same_day_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ignored_same_day_changes(_lz(spark, folder))


def flip_flop_keys(spark: SparkSession, folder: str) -> DataFrame:
    return reports.flip_flop_keys(_lz(spark, folder))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.key_violations(_lz(spark, folder))


def merge_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.merge_conflicts(_lz(spark, folder))


def cast_to_target(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cast_to_target(_lz(spark, folder))


def payload_violations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payload_violations(_lz(spark, folder))


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows, written to their own table in a run folder and read back."""
    lz = _lz(spark, folder)
    q = reports.quarantine_rows(lz)
    path = store.new_run_folder(spark, "quarantine") + "/quarantine_rows"
    q.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def file_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.file_load_summary(_lz(spark, folder))


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.merge_counts(_lz(spark, folder))


def estimate_delta_size(spark: SparkSession, folder: str) -> DataFrame:
    return reports.estimate_delta_size(_lz(spark, folder))


def target_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    lz = _lz(spark, folder)
    return reports.target_key_violations(lz.target, lz.spec.key)


def target_spec_violations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.target_spec_violations(_lz(spark, folder))


# ----------------------------------------------------------------- merges


def update_changed(spark: SparkSession, folder: str, file_id: int = 1) -> DataFrame:
    return merges.update_changed(_lz(spark, folder, file_id), file_id)


def insert_new(spark: SparkSession, folder: str, file_id: int = 1) -> DataFrame:
    return merges.insert_new(_lz(spark, folder, file_id), file_id)


def upsert(spark: SparkSession, folder: str, file_id: int = 1) -> DataFrame:
    return merges.upsert(_lz(spark, folder, file_id), file_id)


def upsert_every_match(spark: SparkSession, folder: str, file_id: int = 1) -> DataFrame:
    return merges.upsert_every_match(_lz(spark, folder, file_id), file_id)


def update_from(spark: SparkSession, folder: str, file_id: int = 1, columns=None) -> DataFrame:
    return merges.update_from(_lz(spark, folder, file_id), file_id, columns)


def insert_select(spark: SparkSession, folder: str, file_id: int = 1, columns=None, where=None) -> DataFrame:
    return merges.insert_select(_lz(spark, folder, file_id), file_id, columns, where)


def load_delta_preview(spark: SparkSession, folder: str, file_id: int = 1) -> DataFrame:
    return merges.load_delta_preview(_lz(spark, folder, file_id), file_id)


# ----------------------------------------------------------------- stored loads


def load_extract(spark: SparkSession, folder: str, file_id: int = 1) -> DataFrame:
    """Load one file into a stored copy of the target; the stored state read back."""
    lz = _lz(spark, folder, file_id)
    sess = LoadSession.start(lz, "load")
    sess.try_load(lz, file_id)
    return sess.target.read()


def load_counts(spark: SparkSession, folder: str, file_id: int = 1) -> DataFrame:
    """The DML record of one load, read back from the DML log; no row when refused."""
    lz = _lz(spark, folder, file_id)
    sess = LoadSession.start(lz, "load")
    res = sess.try_load(lz, file_id)
    if not res.succeeded:
        return spark.createDataFrame([], store.DML_SCHEMA)
    return sess.logs.dml(spark)


def rerun_load(spark: SparkSession, folder: str, file_id: int = 1) -> DataFrame:
    """Load a file twice; what the second run changed."""
    lz = _lz(spark, folder, file_id)
    sess = LoadSession.start(lz, "rerun")
    schema = "UpdatedRows BIGINT, InsertedRows BIGINT"
    first = sess.try_load(lz, file_id)
    if not first.succeeded:
        return spark.createDataFrame([], schema)
    second = sess.try_load(lz, file_id)
    if not second.succeeded:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame([(second.updated_rows, second.inserted_rows)], schema)


def publish_target(spark: SparkSession, folder: str, file_id: int = 1) -> DataFrame:
    """Publish the upsert of one file as the stored target's new state; read it back."""
    lz = _lz(spark, folder, file_id)
    sess = LoadSession.start(lz, "publish")
    zone = lz.with_target(sess.target.read())
    outcome = zone.outcome_of(file_id)
    if not outcome["succeeded"]:
        raise LoadError(f"file {file_id} cannot be merged into {TARGET}", outcome["failures"])
    sess.target.publish(merges.upsert(zone, file_id))
    return sess.target.read()


def load_run_records(spark: SparkSession, folder: str) -> DataFrame:
    """One run record per landed file, each judged alone, appended to the program log."""
    lz = _lz(spark, folder)
    return run_records_for_all(lz, AuditLogs.under(store.new_run_folder(spark, "runs")))


def append_delimited_log(spark: SparkSession, folder: str) -> DataFrame:
    """DML records of every file that loads on its own, appended to a log and read back."""
    lz = _lz(spark, folder)
    logs_root = store.new_run_folder(spark, "log")
    logs = AuditLogs.under(logs_root)
    counts = reports.merge_counts(lz)
    rec = counts.select(
        F.lit(lz.spec.table).alias("Table"),
        F.col("updated_rows").alias("UpdatedRows"),
        F.col("inserted_rows").alias("InsertedRows"),
    )
    write_dml_records(spark, logs, rec)
    return logs.dml(spark)


def publish_partitioned_target(spark: SparkSession, folder: str, file_id: int = 1) -> DataFrame:
    """Load one file into a target stored by version year, rewriting only the years it touches."""
    lz = _lz(spark, folder, file_id)
    stored = YearlyTable.create(store.new_run_folder(spark, "yearly"), lz.target, lz.spec)
    if lz.outcome_of(file_id)["succeeded"]:
        stored.merge(lz.file_rows(file_id))
    return stored.read()


def reconcile_with_export(spark: SparkSession, folder: str, file_id: int = 1) -> DataFrame:
    """Keys on which the target disagrees with a full export after loading it, and how."""
    return history.export_differences(_lz(spark, folder, file_id), file_id)


def profile_landing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """What the landed files bring for each table and column, to choose types and lengths."""
    return reports.profile_columns(_lz(spark, folder))


# ----------------------------------------------------------------- arrival-order replay


def newest_contact_state(spark: SparkSession, folder: str) -> DataFrame:
    """The newest values of every contact, whatever order the files arrived in."""
    return history.newest_state(_lz(spark, folder))


def contact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every contact, with the file that brought it and the time it was current."""
    return history.version_history(_lz(spark, folder))


def back_out_file(spark: SparkSession, folder: str, file_id: int = 1) -> DataFrame:
    """The contacts to delete, insert or rewrite so that one file leaves no trace."""
    return history.without_file(_lz(spark, folder), file_id)


def resume_stored_target(spark: SparkSession, folder: str, cutoff: str = "2026-07-01 00:00:00 UTC") -> DataFrame:
    """Load the files that landed before ``cutoff``, then reopen the stored target by its folder
    and load the rest, as scheduled runs do."""
    lz = _lz(spark, folder)
    files = lz.tables.landed_files
    stored_in = LoadSession.start(lz, "scheduled").folder
    for run, landed in enumerate([files.where(F.col("landed_at") < F.lit(cutoff).cast("timestamp")), files]):
        session = LoadSession.open(spark, stored_in, TARGET)
        # This finds the headers of all files in the first run, and the second goes by them too.
        apply_arrivals(session, lz.with_target(session.target.read()), landed, f"run-{run}")
    return session.target.read()


def contacts_left_behind(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts that are missing or out of date although a newer version was delivered, with its file."""
    return history.left_behind(_lz(spark, folder))


def load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load all files in arrival order; faulty records are set aside instead of failing their files."""
    lz = _lz(spark, folder)
    sess = LoadSession.start(lz, "tolerant")
    apply_arrivals(sess, lz, lz.tables.landed_files, "all", tolerant=True)
    return sess.target.read()


def load_drifted_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all files into a target widened by the columns that extracts bring; respelled headers are accepted."""
    lz = _lz(spark, folder).widened(DRIFTED_COLUMNS, 100)
    sess = LoadSession.start(lz, "drifted")
    sess.target.publish(replay(lz.with_target(sess.target.read())).state)
    return sess.target.read()


def load_every_target(spark: SparkSession, folder: str) -> DataFrame:
    """Load each file into the table it names; tables that do not exist yet are created like the target."""
    lz = _lz(spark, folder)
    tables = {row[0] for row in lz.tables.landed_files.select("target_table").distinct().collect()} - {TARGET}
    loaded = []
    for zone in [lz, *(lz.for_table(table) for table in sorted(tables))]:
        sess = LoadSession.start(zone, "routed")
        own = zone.tables.landed_files.where(F.col("target_table") == zone.spec.table)
        apply_arrivals(sess, zone, own, "all")
        loaded.append(sess.target.read().select(F.lit(zone.spec.table).alias("target_table"), "*"))
    return reduce(DataFrame.union, loaded)


def replay_landing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the target by replaying every landed file in arrival order; publish once."""
    lz = _lz(spark, folder)
    sess = LoadSession.start(lz, "replay")
    result = replay(lz.with_target(sess.target.read()))
    sess.target.publish(result.state)
    return sess.target.read()


def stream_file_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: arrival position, success and counts of the arrival-order load."""
    return replay(_lz(spark, folder)).outcomes


def stream_landing_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing listing, applying arrivals in order; the final state read back."""
    from landmerge.streaming.landing_stream import LandingStream

    lz = _lz(spark, folder)
    sess = LoadSession.start(lz, "stream")
    stream = LandingStream(
        lz.with_target(sess.target.read()),
        sess,
        arrivals_dir=folder,
        checkpoint_dir=f"{sess.folder}/stream-checkpoint",
        glob="landed_files.parquet",
    )
    stream.run_available()
    return stream.state()


def jdbc_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-copy the staged rows of every target extract into a JDBC table and read it back."""
    from landmerge.sources import jdbc

    lz = _lz(spark, folder)
    rows = reports.stage_rows_for_target(lz)
    url = jdbc.embedded_derby_url(store.new_run_folder(spark, "jdbc"))
    jdbc.bulk_copy(rows, url, "staged_contacts")
    bounds = rows.agg(F.min("file_id"), F.max("file_id")).collect()[0]
    if bounds[0] is None:
        return jdbc.read_table(spark, url, "staged_contacts")
    return jdbc.read_table(spark, url, "staged_contacts", partition_column="file_id", bounds=(bounds[0], bounds[1] + 1))


def load_appended_extracts(spark: SparkSession, folder: str, file_ids=None) -> DataFrame:
    """Append several extracts (default: every target file) and merge them as one batch."""
    from landmerge.plans.appended import load_appended

    return load_appended(_lz(spark, folder), file_ids)


def convert_extract_to_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite each CSV extract as one unquoted TSV file (inputs untouched); the lines written."""
    lz = _lz(spark, folder)
    lines = reports.tsv_rewrite(lz)
    out = store.new_run_folder(spark, "tsv")
    # One writer per file so each CSV file becomes exactly one TSV file, lines in order.
    (
        lines.repartition("file_id")
        .sortWithinPartitions("file_id", "line_no")
        .select("file_id", "line")
        .write.partitionBy("file_id")
        # Tasks put their own files in place; else the driver would move them all, one by one.
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .text(out)
    )
    return lines
