"""Referential checks of fact rows against their dimensions.

Each foreign key is checked with a left join against the dimension's key
set (projected to the key only), marking matches; a key fails when it is
not NULL and has no match.  The failing column names are listed in a fixed
order.  Small key sets are broadcast by Spark's size check; large ones are
sort-merge joined with skew splitting, which matters because one vendor
holds a large share of all documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_missing_keys(
    df: DataFrame, checks: Sequence[tuple[str, DataFrame, str]], out: str = "failed_keys"
) -> DataFrame:
    """Add ``out``: comma-separated names of keys that match no dimension row.

    ``checks`` are ``(fact column, dimension frame, dimension key)``; the
    result is the empty string when nothing fails.
    """
    flagged = df
    failures = []
    for i, (col, dim, dim_key) in enumerate(checks):
        keys = dim.select(F.col(dim_key).alias(f"_k{i}")).distinct().withColumn(f"_ok{i}", F.lit(True))
        flagged = flagged.join(keys, flagged[col] == keys[f"_k{i}"], "left").drop(f"_k{i}")
        failures.append(F.when(F.col(col).isNotNull() & F.col(f"_ok{i}").isNull(), F.lit(col)))
    flagged = flagged.withColumn(out, F.concat_ws(",", *failures))
    return flagged.drop(*[f"_ok{i}" for i in range(len(checks))])
