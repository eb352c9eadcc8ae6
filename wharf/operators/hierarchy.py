"""Flatten parent-child forests into edge, level and ancestor-bridge tables.

A forest is stored as ``(id, parent, labels)``.  Three tables come out:

- **edges**: every node with its direct parent's labels, reachable or not;
- **levels**: every node reachable from a root, with its depth;
- **bridge**: one row per reachable node and each of its ancestors, with the
  distance between them, plus a self row.

Every node follows its parents by pointer doubling (:mod:`wharf.operators.chains`)
and collects its ancestor path, nearest first, as an array of ``(id, labels)``
structs, so the bridge is a ``posexplode`` of that path and needs no further
join.  Joining labels afterwards would put every descendant of a root on the
root's key, which is the hottest key a hierarchy has.  The number of rounds
grows with the logarithm of the depth, and no hierarchy is too deep.

Ids must be unique; a repeated id is rejected because it would multiply
rows and could make a cycle reachable.  Orphans (parent id not present),
cycles and their descendants are never reached from a root, so they appear
in the edge table only; :func:`unreachable` says which cut them off.

Distance rules in the bridge: ``level`` is the distance ``k`` to the
ancestor; ``q_level`` is NULL on self rows, 0 for the parent of a depth-1
node, and the node's depth otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.operators.chains import climb
from wharf.operators.columns import root_filter

Labels = Sequence[tuple[str, str]]


@dataclass(frozen=True)
class TreeSpec:
    """How one forest maps onto the three output tables.

    ``node_labels`` and ``ancestor_labels`` are ``(output name, source
    column)`` pairs.  ``self_labels`` gives the source columns used for the
    ancestor-side labels on self rows (same output names as
    ``ancestor_labels``); by default it equals ``ancestor_labels``.
    ``root_level`` is the level stored for roots in the level table (0, or
    None).  ``root_sentinel`` makes a parent equal to it also mark a root;
    such roots store the sentinel as their parent.
    """

    id_col: str
    parent_col: str
    node_id_name: str
    node_labels: Labels
    ancestor_id_name: str
    ancestor_labels: Labels
    self_labels: Labels | None = None
    edge_node_labels: Labels | None = None
    root_level: int | None = 0
    root_sentinel: int | None = None
    legacy_self_rows: bool = False

    def self_sources(self) -> Labels:
        return self.self_labels if self.self_labels is not None else self.ancestor_labels


@dataclass
class Walk:
    """Nodes under a root, with depth and ancestor path, and the nodes cut off from all roots, with the reason."""

    reached: DataFrame
    cut_off: DataFrame


def _struct(labels: Labels) -> Column:
    return F.struct(*[F.col(src).alias(out) for out, src in labels])


def _prepared(df: DataFrame, spec: TreeSpec) -> DataFrame:
    return df.select(
        F.col(spec.id_col).alias("_id"),
        F.col(spec.parent_col).alias("_parent"),
        _struct(spec.node_labels).alias("_node"),
        _struct(spec.ancestor_labels).alias("_anc"),
        _struct(spec.self_sources()).alias("_self"),
    )


def _root_condition(spec: TreeSpec) -> Column:
    return root_filter("_parent", spec.root_sentinel)


def assert_unique_ids(df: DataFrame, id_col: str) -> None:
    """Raise if any id occurs twice; input with repeated ids is an error."""
    repeated = df.groupBy(id_col).count().where(F.col("count") > 1).limit(1)
    if repeated.count() > 0:
        raise ValueError(f"hierarchy input repeats ids in column {id_col!r}")


def walk_from_roots(df: DataFrame, spec: TreeSpec) -> tuple[DataFrame, Walk]:
    """Validate ids and place every node under its root.

    ``reached`` has ``_depth`` and ``_path``, the ancestors nearest first.
    """
    assert_unique_ids(df, spec.id_col)
    nodes = _prepared(df, spec)
    parents = nodes.select(F.col("_id").alias("_pid"), F.struct(F.col("_id").alias("id"), F.col("_anc").alias("anc")).alias("_elem"))
    up = F.when(~F.coalesce(_root_condition(spec), F.lit(False)), F.col("_parent"))
    start = nodes.withColumn("_up", up).join(parents, F.col("_up") == F.col("_pid"), "left")
    known = F.col("_pid").isNotNull()
    own = ["_parent", "_node", "_self"]
    climbed = climb(
        start.select(
            "_id",
            F.col("_pid").alias("_far"),
            F.when(known, F.array("_elem")).otherwise(F.array().cast(T.ArrayType(parents.schema["_elem"].dataType))).alias("_path"),
            F.when(F.col("_up").isNull(), "root").when(~known, "orphan").alias("_end"),
            *own,
        ),
        {
            "_path": lambda near, far: F.concat(near, far),
            "_end": lambda near, far: far,
            **{c: lambda near, far: near for c in own},
        },
    )
    reached = climbed.ended.where("_end = 'root'").select("_id", *own, "_path", F.size("_path").alias("_depth"))
    orphans = climbed.ended.where("_end = 'orphan'").select("_id", "_parent", F.col("_end").alias("reason"))
    return nodes, Walk(reached, orphans.unionByName(climbed.endless.select("_id", "_parent", F.lit("cycle").alias("reason"))))


def _labels_from(struct_col: str, labels: Labels) -> list[Column]:
    return [F.col(f"{struct_col}.{out}").alias(out) for out, _ in labels]


def edges(df: DataFrame, spec: TreeSpec) -> DataFrame:
    """Every node with its direct parent's labels; NULL when the parent is unknown."""
    node_labels = spec.edge_node_labels or spec.node_labels
    child = df.select(
        F.col(spec.id_col).alias("_id"),
        F.col(spec.parent_col).alias("_parent"),
        *[F.col(src).alias(out) for out, src in node_labels],
    )
    parent = df.select(
        F.col(spec.id_col).alias("_pid"),
        *[F.col(src).alias(out) for out, src in spec.ancestor_labels],
    )
    joined = child.join(parent, child["_parent"] == parent["_pid"], "left")
    return joined.select(
        F.col("_id").alias(spec.node_id_name),
        *[F.col(out) for out, _ in node_labels],
        F.col("_parent").alias(spec.ancestor_id_name),
        *[F.col(out) for out, _ in spec.ancestor_labels],
    )


def levels(walk: Walk, spec: TreeSpec) -> DataFrame:
    """Reachable nodes with depth and direct parent; roots get ``root_level``."""
    r = walk.reached
    parent = F.try_element_at(F.col("_path"), F.lit(1))
    is_root = F.col("_depth") == 0
    if spec.root_sentinel is not None:
        parent_id = F.when(is_root, F.lit(spec.root_sentinel).cast("bigint")).otherwise(parent["id"])
    else:
        parent_id = parent["id"]
    if spec.root_level is None:
        level = F.when(is_root, F.lit(None).cast("int")).otherwise(F.col("_depth"))
    else:
        level = F.when(is_root, F.lit(spec.root_level)).otherwise(F.col("_depth"))
    return r.select(
        F.col("_id").alias(spec.node_id_name),
        *_labels_from("_node", spec.node_labels),
        parent_id.alias(spec.ancestor_id_name),
        *[parent["anc"][out].alias(out) for out, _ in spec.ancestor_labels],
        level.cast("int").alias("level"),
    )


def bridge(walk: Walk, spec: TreeSpec) -> DataFrame:
    """One row per reachable node and ancestor at distance 0..depth."""
    r = walk.reached
    node_cols = [F.col("_id").alias(spec.node_id_name), *_labels_from("_node", spec.node_labels)]
    anc_names = [out for out, _ in spec.ancestor_labels]
    if spec.legacy_self_rows:
        parent = F.try_element_at(F.col("_path"), F.lit(1))
        sentinel = spec.root_sentinel if spec.root_sentinel is not None else 0
        is_root = F.col("_depth") == 0
        self_rows = r.select(
            *node_cols,
            F.when(is_root, F.lit(sentinel).cast("bigint"))
            .otherwise(parent["id"])
            .alias(spec.ancestor_id_name),
            *[parent["anc"][n].alias(n) for n in anc_names],
            F.lit(0).alias("level"),
            F.lit(0).alias("q_level"),
        )
    else:
        self_rows = r.select(
            *node_cols,
            F.col("_id").alias(spec.ancestor_id_name),
            *[F.col(f"_self.{n}").alias(n) for n in anc_names],
            F.lit(0).alias("level"),
            F.lit(None).cast("int").alias("q_level"),
        )
    exploded = r.where(F.col("_depth") > 0).select(
        "_id", "_node", "_depth", F.posexplode("_path").alias("_pos", "_elem")
    )
    anc_rows = exploded.select(
        *node_cols,
        F.col("_elem.id").alias(spec.ancestor_id_name),
        *[F.col("_elem.anc")[n].alias(n) for n in anc_names],
        (F.col("_pos") + 1).alias("level"),
        F.when(F.col("_depth") == 1, F.lit(0)).otherwise(F.col("_depth")).alias("q_level"),
    )
    out = self_rows.unionByName(anc_rows)
    return out.withColumn("level", F.col("level").cast("int")).withColumn(
        "q_level", F.col("q_level").cast("int")
    )


def level_counts(walk: Walk) -> DataFrame:
    """Nodes per depth and the greatest depth."""
    counts = walk.reached.groupBy(F.col("_depth").cast("int").alias("level")).agg(F.count(F.lit(1)).alias("nodes"))
    # One row per depth is left by now.
    return counts.select("level", "nodes", F.max("level").over(Window.partitionBy(F.lit(1))).alias("max_level"))


def unreachable(df: DataFrame, spec: TreeSpec) -> DataFrame:
    """Nodes that no walk from a root reaches, with the reason.

    ``orphan``: following parents ends at an id that is not present.
    ``cycle``: following parents revisits a node.
    """
    _, walk = walk_from_roots(df, spec)
    return walk.cut_off.select(F.col("_id").alias("node_id"), F.col("_parent").alias("parent_id"), "reason")


@dataclass
class HierarchyTables:
    edges: DataFrame
    levels: DataFrame
    bridge: DataFrame
    walk: Walk


def flatten(df: DataFrame, spec: TreeSpec) -> HierarchyTables:
    """Build all three tables for one forest."""
    _, w = walk_from_roots(df, spec)
    return HierarchyTables(edges(df, spec), levels(w, spec), bridge(w, spec), w)


# The hierarchies of the purchasing warehouse, with their output names.

EMPLOYEE_TREE = TreeSpec(
    id_col="employee_id",
    parent_col="supervisor_id",
    node_id_name="employee_id",
    node_labels=(("employee_name", "name"), ("employee_job_title", "jobtitle")),
    ancestor_id_name="supervisor_id",
    ancestor_labels=(("supervisor_name", "name"), ("supervisor_job_title", "jobtitle")),
    edge_node_labels=(("employee_name", "name"), ("job_title", "jobtitle")),
    root_level=0,
)

LEGACY_EMPLOYEE_TREE = TreeSpec(
    id_col="employee_id",
    parent_col="supervisor_id",
    node_id_name="employee_id",
    node_labels=(("employee_name", "name"), ("employee_job_title", "jobtitle")),
    ancestor_id_name="supervisor_id",
    ancestor_labels=(("supervisor_name", "name"), ("supervisor_job_title", "jobtitle")),
    edge_node_labels=(("employee_name", "name"), ("job_title", "jobtitle")),
    root_level=0,
    root_sentinel=0,
    legacy_self_rows=True,
)

LOCATION_TREE = TreeSpec(
    id_col="location_id",
    parent_col="parent_id",
    node_id_name="location_id",
    node_labels=(("location", "name"), ("address", "address")),
    ancestor_id_name="parent_id",
    ancestor_labels=(("parent_location", "name"), ("parent_loc_address", "address")),
    root_level=None,
)

SUBSIDIARY_TREE = TreeSpec(
    id_col="subsidiary_id",
    parent_col="parent_id",
    node_id_name="subsidiary_id",
    node_labels=(("full_name", "full_name"),),
    ancestor_id_name="parent_id",
    ancestor_labels=(("parent_full_name", "name"),),
    self_labels=(("parent_full_name", "full_name"),),
    root_level=None,
)

CLASS_TREE = TreeSpec(
    id_col="class_id",
    parent_col="parent_id",
    node_id_name="class_id",
    node_labels=(("class_name", "name"),),
    ancestor_id_name="ancestor_id",
    ancestor_labels=(("ancestor_name", "name"),),
    root_level=0,
)
