"""Which runs of a schedule extract which rows, worked out in one pass over the source.

An incremental run extracts the rows that the source shows by then and that were
modified at or after the mark, the greatest time extracted so far.  So the mark after
a run is the greatest time among all rows shown by then, and a change that arrives
behind the mark is never extracted.  The marks of all runs follow from one aggregated
row per run; whether a run extracts a row is then a comparison within the row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.render import ntz_literal
from wharf.operators.columns import FULL_LOAD_MARK
from wharf.operators.versions import version_order
from wharf.sources.tables import ARRIVED


@dataclass(frozen=True)
class Run:
    """A run that sees the source at ``at`` and extracts from ``mark`` on."""

    run_id: int
    at: dt.datetime
    mark: dt.datetime = FULL_LOAD_MARK


def nightly(first: dt.date, last: dt.date) -> list[Run]:
    """One run at the start of each day, numbered from 1."""
    days = range((last - first).days + 1)
    return [Run(n + 1, dt.datetime.combine(first + dt.timedelta(days=n), dt.time())) for n in days]


def with_marks(rows: DataFrame, runs: Sequence[Run], time_col: str = "date_last_modified") -> list[Run]:
    """The runs, in order of time, with the marks that they find.

    ``rows`` have ``arrived_at``, NULL for what the source shows from the start.
    """
    missed = F.size(F.filter(F.array(*[ntz_literal(r.at) for r in runs]), lambda at: at < F.col(ARRIVED)))
    # At most one row for each run comes to the driver.
    first_shown = rows.groupBy(F.when(F.col(ARRIVED).isNull(), 0).otherwise(missed).alias("n")).agg(F.max(time_col).alias("top"))
    tops = {r["n"]: r["top"] for r in first_shown.collect()}
    marked, mark = [], FULL_LOAD_MARK
    for n, run in enumerate(runs):
        marked.append(Run(run.run_id, run.at, mark))
        mark = max(mark, tops.get(n) or mark)
    return marked


def extracting_runs(runs: Sequence[Run], time_col: str = "date_last_modified") -> Column:
    """The ids of all runs that extract a row; rows at the mark are extracted again."""
    marked = F.array(*[F.struct(F.lit(r.run_id).alias("id"), ntz_literal(r.at).alias("at"), ntz_literal(r.mark).alias("mark")) for r in runs])

    def extracts(run: Column) -> Column:
        return (F.col(ARRIVED).isNull() | (F.col(ARRIVED) <= run["at"])) & (F.col(time_col) >= run["mark"])

    return F.transform(F.filter(marked, extracts), lambda run: run["id"])


def behind_source(versions: DataFrame, key: str = "transaction_id", time_col: str = "date_last_modified", tie_col: str = "status") -> DataFrame:
    """Keys whose newest version was never loaded.

    ``versions`` has the versions of the source, and ``loaded`` says whether the
    warehouse has one; those of the warehouse may stand beside them as rows of their own.
    ``finding`` is ``missing`` if no version was loaded, else ``outdated``.
    """
    version = F.struct(*version_order(time_col, tie_col))
    newest = versions.groupBy(key).agg(F.max(version).alias("s"), F.max(F.when(F.col("loaded"), version)).alias("w"))
    return newest.where(~F.col("s").eqNullSafe(F.col("w"))).select(
        key,
        F.when(F.col("w").isNull(), "missing").otherwise("outdated").alias("finding"),
        F.col("s._time").alias("source_modified"),
        F.col("s._tie").alias("source_status"),
        F.col("w._time").alias("warehouse_modified"),
        F.col("w._tie").alias("warehouse_status"),
    )
