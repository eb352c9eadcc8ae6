"""Source tables of the purchasing system, read as Parquet.

Each source is a table named after the entity it holds (``transactions``,
``vendor_master``, ``employees`` ...).  Reading is lazy: filters and column
selections applied later are pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.render import ntz_literal

#: Tables whose later rows come in a table of their own, with the time from which the source shows them.
CHANGES = {"transactions": "transaction_changes"}
ARRIVED = "arrived_at"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table from ``root``."""
    return spark.read.parquet(table_path(root, name))


def with_changes(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table with all changes that came later; ``arrived_at`` is NULL for rows shown from the start."""
    first, later = read_source(spark, root, name), read_source(spark, root, CHANGES[name])
    return first.withColumn(ARRIVED, F.lit(None).cast(later.schema[ARRIVED].dataType)).unionByName(later)


class Sources:
    """Lazy access to the source tables under one folder: ``src.transactions``.

    With ``shown_at``, tables are as the source showed them at that time: the
    changes that had arrived by then are among their rows.

    Each table is opened once per instance, so a plan that uses one lookup
    table many times lists its files and reads its footers once.
    """

    def __init__(self, spark: SparkSession, root: str, shown_at: dt.datetime | None = None):
        self.spark = spark
        self.root = root
        self.shown_at = shown_at
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def _open(self, name: str) -> DataFrame:
        if self.shown_at is None or name not in CHANGES:
            return read_source(self.spark, self.root, name)
        shown = F.col(ARRIVED).isNull() | (F.col(ARRIVED) <= ntz_literal(self.shown_at))
        return with_changes(self.spark, self.root, name).where(shown).drop(ARRIVED)
