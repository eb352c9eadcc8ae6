"""Documents to training text, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage before
it kept.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm import benchmarks, mixing, near_copies, pii, quality
from wharf.llm.tables import saved


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality.judge_quality(docs.select(F.struct("*").alias("row"), "text", "lang"))
    return judged.where("kept").select("row.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return benchmarks.without_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    found = pii.find_pii(docs.withColumn("_row", F.struct("*")), pii.train_pii_model(spark))
    clean = found.withColumn("_clean", pii.redacted("text", "pii"))
    replaced = {"text": F.col("_clean"), "n_chars": F.length("_clean").cast(docs.schema["n_chars"].dataType)}
    return clean.select(*(replaced.get(c, F.col("_row")[c]).alias(c) for c in docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights: blocks of training text in shards."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality", good_quality),
    ("near_copies", one_of_near_copies),
    ("benchmark", decontaminated),
    ("personal_data", without_personal_data),
    ("mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
