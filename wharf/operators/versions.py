"""Version reduction: the current row per key, and history without repeats.

Sources re-send a document when it changes, with a later
``date_last_modified``; exact copies also occur.  The current version of a
key is the greatest ``(time is not NULL, time, status)``: a version without
a time never replaces one with a time, and equal times are decided by the
greater status text.  Versions equal in key, time and status are copies.

The reduction is a ``max`` over a struct whose leading fields are the
ordering, so it aggregates partially on the map side and is commutative,
associative and idempotent: merging changes in any batch split or order,
or applying a batch twice, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version_order(time_col: str = "date_last_modified", tie_col: str = "status") -> list[Column]:
    return [
        F.col(time_col).isNotNull().alias("_has_time"),
        F.col(time_col).alias("_time"),
        F.col(tie_col).alias("_tie"),
    ]


def latest_versions(
    df: DataFrame,
    key: str = "transaction_id",
    time_col: str = "date_last_modified",
    tie_col: str = "status",
) -> DataFrame:
    """One row per key: its greatest version, all columns unchanged."""
    payload = [c for c in df.columns if c != key]
    best = F.max(F.struct(*version_order(time_col, tie_col), *[F.col(c) for c in payload]))
    g = df.groupBy(key).agg(best.alias("_v"))
    return g.select(key, *[F.col(f"_v.{c}").alias(c) for c in payload])


def merge_latest(current: DataFrame, changes: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Merge a batch of changes into a current-state table (same columns)."""
    return latest_versions(current.unionByName(changes.select(*current.columns)), key)


def merged_versions(current: DataFrame, changes: DataFrame, key: str = "transaction_id") -> DataFrame:
    """The latest version per key with ``changed``: whether it comes from ``changes`` and is not in ``current``.

    A version that both hold stays as ``current`` has it.
    """
    both = current.withColumn("_held", F.lit(True)).unionByName(changes.select(*current.columns).withColumn("_held", F.lit(False)))
    payload = [c for c in current.columns if c != key]
    best = F.max(F.struct(*version_order(), F.col("_held"), *[F.col(c) for c in payload]))
    merged = both.groupBy(key).agg(best.alias("_v"))
    return merged.select(key, *[F.col(f"_v.{c}").alias(c) for c in payload], (~F.col("_v._held")).alias("changed"))


def new_versions(
    incoming: DataFrame, history: DataFrame, version_key: Sequence[str]
) -> DataFrame:
    """Versions of ``incoming`` not yet in ``history``, one row each.

    NULL-safe on the version key, so a version without a time still matches
    itself.
    """
    distinct_in = incoming.dropDuplicates(list(version_key))
    h = history.select(*[F.col(c).alias(f"_h_{c}") for c in version_key])
    cond = None
    for c in version_key:
        part = distinct_in[c].eqNullSafe(h[f"_h_{c}"])
        cond = part if cond is None else cond & part
    return distinct_in.join(h, cond, "left_anti")
