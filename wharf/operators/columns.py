"""Projection and filter operators shared by every extract.

Each is a single ``select`` or ``where`` so Catalyst can fuse them with the
scan, push the predicates into Parquet and prune unread columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.render import TIMESTAMP_FORMAT, ntz_literal, parse_timestamp

FULL_LOAD_MARK = dt.datetime(1900, 1, 1)

RUN_ID = "RunID"


def as_mark(mark: dt.datetime | str | None) -> dt.datetime:
    """Accept a mark as a datetime or as ``yyyy-MM-dd HH:mm:ss`` text."""
    if mark is None:
        return FULL_LOAD_MARK
    if isinstance(mark, str):
        return dt.datetime.strptime(mark, "%Y-%m-%d %H:%M:%S")
    return mark


def mark_literal(mark: dt.datetime | str | None) -> Column:
    """A timestamp-without-zone literal for a mark.

    Text marks are parsed by Spark in the extract format, so the same text
    that a user passes is what the filter compares with.
    """
    if isinstance(mark, str):
        return parse_timestamp(F.lit(mark), TIMESTAMP_FORMAT)
    return ntz_literal(as_mark(mark))


def stamp_run_id(df: DataFrame, run_id: int | Column) -> DataFrame:
    """Prepend the run id as the first column, ``RunID``."""
    return df.select(F.lit(run_id).cast("bigint").alias(RUN_ID), "*")


def stamp_feed(df: DataFrame, run_id: int) -> DataFrame:
    """Stamp a flat-file feed: ``RunID`` first and the old first column moved last.

    ``a, b, c`` becomes ``RunID, b, c, a``; the staging tables load by
    position, so this column order must be kept.
    """
    cols = df.columns
    return df.select(
        F.lit(run_id).cast("bigint").alias(RUN_ID), *[F.col(c) for c in cols[1:]], F.col(cols[0])
    )


def insert_constant_columns(
    df: DataFrame,
    at: Sequence[tuple[int, str, object]] = (),
    append: Sequence[tuple[str, object]] = (),
) -> DataFrame:
    """Insert literal columns at 0-based positions, and append others at the end.

    Positions refer to the final column list, applied in ascending order.
    """
    exprs: list[Column] = [F.col(c) for c in df.columns]
    for pos, name, value in sorted(at, key=lambda x: x[0]):
        exprs.insert(pos, F.lit(value).alias(name))
    exprs.extend(F.lit(value).alias(name) for name, value in append)
    return df.select(*exprs)


def modified_since(
    df: DataFrame, col: str, mark: dt.datetime | str | None, inclusive: bool = True
) -> DataFrame:
    """Rows modified at (or strictly after) the mark; NULL times never qualify."""
    bound = mark_literal(mark)
    cond = F.col(col) >= bound if inclusive else F.col(col) > bound
    return df.where(cond)


def filter_by_type(df: DataFrame, col: str, value: str) -> DataFrame:
    """Keep one document type from a shared table; the match is exact."""
    return df.where(F.col(col) == F.lit(value))


def root_filter(parent: str, sentinel: int | None = None) -> Column:
    """Condition for hierarchy roots: NULL parent, or also the legacy sentinel."""
    cond = F.col(parent).isNull()
    if sentinel is not None:
        cond = cond | (F.col(parent) == F.lit(sentinel))
    return cond
