"""Column profiles used to validate an extract.

One pass over the table computes, for every column, the row count, the
exact NULL count and a HyperLogLog++ distinct count.

Each row is unpivoted, inside the scan stage, into one ``(column index,
value hash)`` entry per column, and the entries are aggregated per column
index.  That keeps one sketch per aggregation buffer: a single global
aggregate holding a sketch for every column would need tens of thousands
of buffer fields, which falls out of generated code and runs several
times slower.  The partial aggregate leaves one small buffer per column
and task, so the shuffle is tiny whatever the table size.

Values are hashed with ``xxhash64`` before sketching, so every column type
goes through the same sketch; NULLs are left out of the distinct count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RSD = 0.01


def profile_columns(df: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """``column_name, rows, nulls, distinct_approx`` for every column of ``df``."""
    names = df.columns
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("_i"),
                F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("_h"),
            )
            for i, c in enumerate(names)
        ]
    )
    long = df.select(F.inline(entries))
    folded = long.groupBy("_i").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_h").alias("_filled"),
        F.approx_count_distinct("_h", rsd).alias("_distinct"),
    )
    column_name = F.element_at(F.array(*[F.lit(c) for c in names]), F.col("_i") + 1)
    return folded.select(
        column_name.alias("column_name"),
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("_filled")).cast("bigint").alias("nulls"),
        F.col("_distinct").cast("double").alias("distinct_approx"),
    )


#: Sketches of 2^14 registers are within 1% of the distinct count as a rule.
SKETCH_SIZE = 14


def profile_sketches(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """``column_name, rows, nulls, sketch`` for each of ``columns`` and value of ``by``.

    Sketches of distinct values can be stored and merged later.
    """
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("_h")) for c in columns]
    )
    return df.select(by, F.inline(entries)).groupBy(by, "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_h").isNull()).alias("nulls"),
        F.hll_sketch_agg("_h", SKETCH_SIZE).alias("sketch"),
    )


def merged_profiles(profiles: DataFrame, order: str) -> DataFrame:
    """Stored profiles with the totals over all profiles up to each, in the order of ``order``."""
    so_far = Window.partitionBy("column_name").orderBy(order)

    def distinct(sketch: Column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")

    return profiles.select(
        order,
        "column_name",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("nulls", F.lit(0)).alias("nulls"),
        distinct(F.col("sketch")).alias("distinct_approx"),
        F.coalesce(F.sum("rows").over(so_far), F.lit(0)).alias("rows_so_far"),
        distinct(F.hll_union_agg("sketch").over(so_far)).alias("distinct_so_far"),
    )
