"""Turn raw documents into packed training sequences, stage by stage.

Every stage but the last returns the columns of ``documents``; its result is
written as Parquet in the shared checkpoint folder and read by the next.

Null, empty and short texts fail the quality rules.  Of repeated rows one
stays, as of other near copies.  An empty table gives no sequences.  The rules
know the function words of English, German, French and Spanish, so texts in
other languages are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landmerge.llm import decontamination, quality_rules, secrets, sequences, simhash
from landmerge.llm.queries import tokenizer_path
from landmerge.sources.store import new_run_folder
from landmerge.sources.tables import table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fail the base rule or a rule of the table."""
    return quality_rules.passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontamination.uncontaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by a mark of its kind."""
    docs = docs.withColumn("text", secrets.without_secrets(F.col("text")))
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return sequences.pack(docs, tokenizer_path())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the packed pieces."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    out = new_run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
