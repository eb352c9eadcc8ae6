"""Append-only version history of a fact.

Incremental extracts overlap at the mark (the bound is inclusive), so the
same version can arrive in two runs.  Each run appends only the versions
the history does not hold yet, found with a NULL-safe anti join on the
version key; rows already in the history are never rewritten.  A version belongs
to the month of its time, so a run only reads the months that it brings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.operators.versions import new_versions
from wharf.session import checkpoint_once
from wharf.sources import landing

MONTH = "month"
PO_VERSION_KEY = ("transaction_id", "date_last_modified", "status")


def read_history(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not landing.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def history_of_months(history: DataFrame, months: Sequence[str]) -> DataFrame:
    """The versions of some months; the files of the others are not opened."""
    return history.where(F.col(MONTH).isin(*months))


def append_new_versions(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    run: int,
    version_key: Sequence[str] = PO_VERSION_KEY,
    time_col: str = "date_last_modified",
) -> int:
    """Append versions of ``incoming`` missing from the history at ``path``.

    Returns the number of versions appended; each carries ``first_run``.  The history is
    partitioned by the month of ``time_col`` (``none`` without a time), which is its column ``month``.
    """
    dated = incoming.withColumn(MONTH, F.coalesce(F.date_format(time_col, "yyyy-MM"), F.lit("none")))
    # An increment has few months.
    months = [r[MONTH] for r in dated.select(MONTH).distinct().collect()]
    schema = history_schema(incoming)
    history = history_of_months(read_history(spark, path, schema), months)
    fresh = new_versions(dated, history, version_key).withColumn("first_run", F.lit(run).cast("int"))
    # The anti join reads the history, so the new rows are materialised
    # before they are appended to the same folder.
    staged, n = checkpoint_once(fresh)
    if n:
        staged.write.mode("append").partitionBy(MONTH).parquet(path)
    return n


def history_schema(incoming: DataFrame) -> T.StructType:
    added = [T.StructField("first_run", T.IntegerType()), T.StructField(MONTH, T.StringType())]
    return T.StructType(incoming.schema.fields + added)
