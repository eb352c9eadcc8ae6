"""Follow parent links to their ends by pointer doubling.

Every node starts with a pointer to its parent.  Each round replaces the
pointer by that of the node it points at, so it reaches twice as far: a chain
of 1,500 nodes takes 11 rounds, and no chain is too long.  A round is one join
of the nodes still on their way with all nodes, written to the shared folder.

A node that has a chain of ``d`` links has nodes with all shorter chains above
it.  So when a round ends no chain, none is left that ends: the remaining
nodes are on a cycle or lead into one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.session import fresh_folder

#: From a node's own value and the value of the node it points at, the value over both stretches.
Merge = Callable[[Column, Column], Column]

ROUND = "_round"


@dataclass
class Rounds:
    """What each round found, in one table partitioned by round."""

    path: str
    start: DataFrame
    written: int = 0

    def add(self, df: DataFrame) -> tuple[int, int]:
        """Write the next round; returns its rows and how many still have a pointer."""
        seen = Observation()
        rows = df.observe(seen, F.count(F.lit(1)).alias("rows"), F.count("_far").alias("open"))
        rows.select(*self.start.columns).write.parquet(f"{self.path}/{ROUND}={self.written}")
        self.written += 1
        return seen.get["rows"], seen.get["open"]

    def read(self) -> DataFrame:
        schema = T.StructType([*self.start.schema.fields, T.StructField(ROUND, T.IntegerType())])
        return self.start.sparkSession.read.schema(schema).option("basePath", self.path).parquet(self.path)

    def last(self) -> DataFrame:
        return self.read().where(F.col(ROUND) == self.written - 1).drop(ROUND)


@dataclass
class Climb:
    """Nodes whose chain ends, nodes whose chain never does, and where 1, 2, 4 ... links lead (``_id``, ``_far``)."""

    ended: DataFrame
    endless: DataFrame
    jumps: list[DataFrame]


def _rounds(start: DataFrame) -> Rounds:
    return Rounds(fresh_folder(start.sparkSession, "chains"), start)


def _doubled(nodes: DataFrame, known: DataFrame, merges: Mapping[str, Merge]) -> DataFrame:
    """``nodes`` with the pointers of the nodes they point at.

    Very many nodes can point at one; the other side of the join has it once, so
    adaptive execution splits them over several tasks.
    """
    far = known.select([F.col(c).alias(f"{c}_far") for c in ["_id", "_far", *merges]])
    return nodes.join(far, nodes["_far"] == far["_id_far"]).select(
        "_id",
        F.col("_far_far").alias("_far"),
        *[merge(F.col(c), F.col(f"{c}_far")).alias(c) for c, merge in merges.items()],
    )


def climb(start: DataFrame, merges: Mapping[str, Merge]) -> Climb:
    """Follow ``_far`` from every node until it is NULL.

    ``start`` has unique ``_id``s, ``_far`` (the parent, which must be a node too, or
    NULL) and the columns of ``merges``, which describe the stretch up to ``_far``.
    """
    rounds = _rounds(start)
    _, open_ = rounds.add(start)
    before = None
    while open_ and open_ != before:
        before = open_
        known = rounds.read().where(F.col("_far").isNull() | (F.col(ROUND) == rounds.written - 1))
        _, open_ = rounds.add(_doubled(rounds.last().where("_far is not null"), known, merges))
    written = rounds.read()
    return Climb(
        written.where("_far is null").drop(ROUND),
        rounds.last().where("_far is not null"),
        [written.where(F.col("_far").isNotNull() & (F.col(ROUND) == k)).select("_id", "_far") for k in range(rounds.written - 1)],
    )


def _cycle_entries(links: DataFrame) -> DataFrame:
    """For links that all lead into cycles, the smallest node of each cycle as ``_cut``.

    After as many links as there are nodes, a pointer stands on a cycle, and as many
    links more pass all of it.
    """
    rounds = _rounds(links.select("_id", "_far", F.col("_far").alias("_least")))
    n, _ = rounds.add(rounds.start)
    while 2 ** (rounds.written - 1) < n:
        rounds.add(_doubled(rounds.last(), rounds.last(), {"_least": F.least}))
    passed = _doubled(rounds.last(), rounds.last(), {"_least": lambda own, far: far})
    return passed.select(F.col("_least").alias("_cut")).distinct()


_STEPS: Mapping[str, Merge] = {"_steps": lambda own, far: own + far, "_top": lambda own, far: far}


def _steps_from(links: DataFrame) -> DataFrame:
    return links.select(
        "_id",
        "_far",
        F.when(F.col("_far").isNull(), 0).otherwise(1).cast("long").alias("_steps"),
        F.when(F.col("_far").isNull(), F.col("_id")).alias("_top"),
    )


def steps_up(nodes: DataFrame, pairs: DataFrame, node: str, parent: str, start: str, goal: str) -> DataFrame:
    """Add ``steps`` to ``pairs``: the fewest parent links from ``start`` to ``goal``, NULL if it is never reached.

    A chain ends at a node without a parent or at a parent that is no node; that
    last id can still be the goal.  Chains that run into a cycle count like any other.

    Every cycle is cut above its smallest node, which makes all chains end.  The goal
    is then above the start exactly if the ancestor as many links up as their distances
    to the end differ is the goal.  Powers of two of links find that ancestor.  Chains
    into a cycle look once more, from where the cut link leads.
    """
    known = nodes.select(F.col(node).alias("_id"), F.col(parent).alias("_far"))
    ends = known.select(F.col("_far").alias("_id")).where("_id is not null").distinct().join(known, "_id", "left_anti")
    links = known.unionByName(ends.withColumn("_far", F.lit(None).cast(known.schema["_far"].dataType)))
    found = climb(_steps_from(links), _STEPS)
    reached, jumps, cuts = found.ended, found.jumps, None
    endless = found.endless.select("_id").join(links, "_id")
    if found.endless.limit(1).count():
        cuts = endless.join(_cycle_entries(endless), F.col("_id") == F.col("_cut")).select("_cut", "_far")
        opened = endless.join(cuts.select(F.col("_cut").alias("_id"), F.lit(True).alias("_is_cut")), "_id", "left")
        again = climb(_steps_from(opened.select("_id", F.when(F.col("_is_cut").isNull(), F.col("_far")).alias("_far"))), _STEPS)
        reached = reached.unionByName(again.ended)
        apart = [jump.join(found.endless.select("_id"), "_id", "left_anti") for jump in found.jumps]
        jumps = [
            one.unionByName(other) if one and other else one or other for one, other in zip_longest(apart, again.jumps)
        ]

    asked = pairs.select(F.col(start).alias("_start"), F.col(goal).alias("_goal")).distinct()
    place = reached.select(F.col("_id"), "_steps", "_top")
    at_goal = place.select(F.col("_id").alias("_goal"), F.col("_steps").alias("_goal_steps"))
    placed = asked.join(at_goal, "_goal").join(place.withColumnRenamed("_id", "_start"), "_start")
    search = placed.select(
        "_start", "_goal", F.col("_start").alias("_at"), (F.col("_steps") - F.col("_goal_steps")).alias("_up"), F.lit(0).cast("long").alias("_before")
    )
    if cuts is not None:
        beyond = cuts.join(place, F.col("_far") == F.col("_id")).select(
            F.col("_cut").alias("_top"), F.col("_far").alias("_at"), F.col("_steps").alias("_at_steps")
        )
        search = search.unionByName(
            placed.join(beyond, "_top").select(
                "_start", "_goal", "_at", (F.col("_at_steps") - F.col("_goal_steps")).alias("_up"), (F.col("_steps") + 1).alias("_before")
            )
        )
    search = search.where("_up >= 0").withColumn("_total", F.col("_before") + F.col("_up"))
    for k, jump in enumerate(jumps):
        leap = jump.select(F.col("_id").alias("_from"), F.col("_far").alias("_to"))
        needed = F.shiftright("_up", k).bitwiseAND(F.lit(1)) == 1
        search = search.join(leap, (F.col("_at") == F.col("_from")) & needed, "left").withColumn(
            "_at", F.when(needed, F.col("_to")).otherwise(F.col("_at"))
        ).drop("_from", "_to")
    hit = search.where("_at = _goal").groupBy("_start", "_goal").agg(F.min("_total").alias("_found"))
    same = F.when(F.col(start) == F.col(goal), F.lit(0).cast("long"))
    return (
        pairs.join(hit, (F.col(start) == F.col("_start")) & (F.col(goal) == F.col("_goal")), "left")
        .withColumn("steps", F.coalesce(same, F.col("_found")))
        .drop("_start", "_goal", "_found")
    )
