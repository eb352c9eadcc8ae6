"""Parallel extraction of a source table over JDBC.

The table is read in ``slices`` parallel range scans on a numeric id
column.  Spark's JDBC source turns the bounds into per-slice ``WHERE``
clauses whose first and last slices are open-ended, so no row outside the
bounds is lost and none is read twice.  When bounds are not given they are
read from the source with one ``min``/``max`` query (one row).  Filters and
the column list are pushed into the source query.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def id_bounds(
    spark: SparkSession, url: str, table: str, id_col: str, properties: Mapping[str, str]
) -> tuple[int, int] | None:
    q = f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=dict(properties)).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_sliced(
    spark: SparkSession,
    url: str,
    table: str,
    id_col: str,
    slices: int,
    columns: Sequence[str] | None = None,
    where: Column | None = None,
    properties: Mapping[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` in ``slices`` id ranges, with pushed-down columns and filter."""
    props = {"fetchsize": str(fetch_size), **dict(properties or {})}
    b = bounds or id_bounds(spark, url, table, id_col, props)
    if b is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        lo, hi = b
        df = spark.read.jdbc(
            url,
            table,
            column=id_col,
            lowerBound=lo,
            upperBound=hi + 1,
            numPartitions=max(1, slices),
            properties=props,
        )
    if columns is not None:
        df = df.select(*columns)
    if where is not None:
        df = df.where(where)
    return df
