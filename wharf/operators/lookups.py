"""Equi-join operators that denormalise dimensions.

Every lookup is projected down to its key and the renamed labels before the
join, so the shuffle (or broadcast) carries only what the output needs.
Spark chooses the physical join: a lookup whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` is broadcast (Catalyst's size
check); larger ones go through sort-merge, where adaptive execution splits
skewed keys such as a vendor holding a tenth of all purchase orders.
NULL keys never match.  A lookup key present twice multiplies rows, as an
outer join does.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ids = itertools.count()


def _key_name() -> str:
    return f"__lookup_key_{next(_ids)}"


def lookup(
    df: DataFrame,
    table: DataFrame,
    left_key: str,
    right_key: str,
    labels: Mapping[str, str | Column],
    how: str = "left",
) -> DataFrame:
    """Join ``table`` on ``left_key = right_key`` and add the label columns.

    ``labels`` maps each output name to a column of ``table`` (a name or an
    expression over it).  ``how`` is ``left`` for optional lookups and
    ``inner`` for required ones.
    """
    k = _key_name()
    right = table.select(
        F.col(right_key).alias(k),
        *[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in labels.items()],
    )
    joined = df.join(right, df[left_key] == right[k], how)
    return joined.drop(k)


def required_lookup(
    df: DataFrame, table: DataFrame, left_key: str, right_key: str, labels: Mapping[str, str | Column]
) -> DataFrame:
    """A lookup whose parent is mandatory: rows without a match are dropped."""
    return lookup(df, table, left_key, right_key, labels, how="inner")


def role_lookups(
    df: DataFrame,
    table: DataFrame,
    right_key: str,
    label: str | Column,
    roles: Mapping[str, str],
) -> DataFrame:
    """Join one lookup under several roles; ``roles`` maps output name to left key."""
    out = df
    for name, left_key in roles.items():
        out = lookup(out, table, left_key, right_key, {name: label})
    return out


def scope(
    df: DataFrame,
    key: str,
    mapping: DataFrame,
    mapping_key: str,
    mapping_owner: str,
    owners: DataFrame,
    owner_key: str,
    owner_filter: Column,
    owner_labels: Mapping[str, str],
) -> DataFrame:
    """Limit rows to owners chosen by ``owner_filter`` through a many-to-many map.

    One output row per matching map row (a repeated map row repeats the
    output), so this is an inner join and not a semi join.
    """
    chosen = owners.where(owner_filter).select(
        F.col(owner_key).alias("__owner"), *[F.col(s).alias(o) for o, s in owner_labels.items()]
    )
    links = mapping.select(F.col(mapping_key).alias("__member"), F.col(mapping_owner).alias("__owner"))
    links = links.join(chosen, "__owner", "inner").drop("__owner")
    return df.join(links, df[key] == links["__member"], "inner").drop("__member")


def exclude(df: DataFrame, key: str, excluded: DataFrame, excluded_key: str) -> DataFrame:
    """Drop rows whose key appears in ``excluded`` (NOT EXISTS; NULLs never match)."""
    k = _key_name()
    right = excluded.select(F.col(excluded_key).alias(k))
    return df.join(right, df[key] == right[k], "left_anti")
