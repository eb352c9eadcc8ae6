"""Runnable hierarchy builds: employees, locations, subsidiaries and classes.

The ``*_build`` jobs write the edge, level and bridge tables of one run
as new committed versions under a fresh folder and return the bridge.
The ``*_levels`` and ``*_edges`` jobs return one table each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.operators import hierarchy as h
from wharf.plans.loads import Warehouse
from wharf.session import fresh_folder
from wharf.sources import staging
from wharf.sources.tables import read_source


def build_and_write(spark: SparkSession, nodes: DataFrame, spec: h.TreeSpec, name: str) -> h.HierarchyTables:
    """Flatten ``nodes`` and replace the three tables of hierarchy ``name``."""
    wh = Warehouse(fresh_folder(spark, f"{name}_hierarchy"))
    tables = h.flatten(nodes, spec)
    staging.replace_table(spark, tables.edges, wh.table(f"{name}_edges"))
    staging.replace_table(spark, tables.levels, wh.table(f"{name}_levels"))
    staging.replace_table(spark, tables.bridge, wh.table(f"{name}_bridge"))
    return h.HierarchyTables(
        staging.read_table(spark, wh.table(f"{name}_edges")),
        staging.read_table(spark, wh.table(f"{name}_levels")),
        staging.read_table(spark, wh.table(f"{name}_bridge")),
        tables.walk,
    )


def employee_hierarchy_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The supervisor tree as an ancestor bridge, with edge and level tables written."""
    return build_and_write(spark, read_source(spark, source_dir, "employees"), h.EMPLOYEE_TREE, "employee").bridge


def employee_hierarchy_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every employee reachable from the top, with depth and direct supervisor."""
    _, w = h.walk_from_roots(read_source(spark, source_dir, "employees"), h.EMPLOYEE_TREE)
    return h.levels(w, h.EMPLOYEE_TREE)


def employee_hierarchy_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every employee with the direct supervisor's name and title, reachable or not."""
    return h.edges(read_source(spark, source_dir, "employees"), h.EMPLOYEE_TREE)


def legacy_employee_hierarchy_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employee bridge under the older rules (supervisor 0 is a root marker)."""
    nodes = read_source(spark, source_dir, "employees")
    return build_and_write(spark, nodes, h.LEGACY_EMPLOYEE_TREE, "legacy_employee").bridge


def legacy_employee_hierarchy_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employee level table where a supervisor of 0 also marks a top employee."""
    _, w = h.walk_from_roots(read_source(spark, source_dir, "employees"), h.LEGACY_EMPLOYEE_TREE)
    return h.levels(w, h.LEGACY_EMPLOYEE_TREE)


def location_hierarchy_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location tree as an ancestor bridge with names and addresses; all three tables written."""
    return build_and_write(spark, read_source(spark, source_dir, "locations"), h.LOCATION_TREE, "location").bridge


def location_hierarchy_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reachable location with its depth (NULL for roots) and its parent."""
    _, w = h.walk_from_roots(read_source(spark, source_dir, "locations"), h.LOCATION_TREE)
    return h.levels(w, h.LOCATION_TREE)


def location_hierarchy_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every location with its direct parent's name and address, reachable or not."""
    return h.edges(read_source(spark, source_dir, "locations"), h.LOCATION_TREE)


def subsidiary_hierarchy_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The subsidiary tree as an ancestor bridge: nodes by full name, ancestors by short name."""
    nodes = read_source(spark, source_dir, "subsidiaries")
    return build_and_write(spark, nodes, h.SUBSIDIARY_TREE, "subsidiary").bridge


def subsidiary_hierarchy_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reachable subsidiary with its depth (NULL for roots) and its parent's short name."""
    _, w = h.walk_from_roots(read_source(spark, source_dir, "subsidiaries"), h.SUBSIDIARY_TREE)
    return h.levels(w, h.SUBSIDIARY_TREE)


def subsidiary_hierarchy_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every subsidiary with its direct parent's short name, reachable or not."""
    return h.edges(read_source(spark, source_dir, "subsidiaries"), h.SUBSIDIARY_TREE)


def class_hierarchy_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class tree as an ancestor bridge with the usual distance rules."""
    _, w = h.walk_from_roots(read_source(spark, source_dir, "classes"), h.CLASS_TREE)
    return h.bridge(w, h.CLASS_TREE)


def hierarchy_level_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees per depth of the supervisor tree, with the greatest depth."""
    _, w = h.walk_from_roots(read_source(spark, source_dir, "employees"), h.EMPLOYEE_TREE)
    return h.level_counts(w)


def hierarchy_unreachable_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nodes no build reaches, per hierarchy, with ``orphan`` or ``cycle`` as the reason.

    The four forests are independent, so their walks run side by side from
    threads of the same session.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.sql import functions as F

    forests = (
        ("employee", "employees", h.EMPLOYEE_TREE),
        ("location", "locations", h.LOCATION_TREE),
        ("subsidiary", "subsidiaries", h.SUBSIDIARY_TREE),
        ("class", "classes", h.CLASS_TREE),
    )

    def cut(forest):
        name, table, spec = forest
        found = h.unreachable(read_source(spark, source_dir, table), spec)
        return found.select(F.lit(name).alias("hierarchy"), "node_id", "parent_id", "reason")

    with ThreadPoolExecutor(max_workers=len(forests)) as pool:
        parts = list(pool.map(cut, forests))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# The same tables as DuckDB SQL, for the tests.  Reachable nodes and their ancestors come from
# recursive queries: down from the roots, then up from each reached node.

_REACH = """
reach(id, depth) AS (
  SELECT {id}, 0 FROM {t} WHERE {root}
  UNION ALL
  SELECT c.{id}, r.depth + 1 FROM {t} c JOIN reach r ON c.{parent} = r.id WHERE NOT ({croot})
),
up(node, anc, k) AS (
  SELECT id, id, 0 FROM reach
  UNION ALL
  SELECT u.node, p.{parent}, u.k + 1 FROM up u JOIN {t} p ON p.{id} = u.anc WHERE NOT ({proot})
)"""


def _reach(t: str, id_: str, parent: str, sentinel: bool = False) -> str:
    root = f"{parent} IS NULL" + (f" OR {parent} = 0" if sentinel else "")
    croot = f"c.{parent} IS NULL" + (f" OR c.{parent} = 0" if sentinel else "")
    proot = f"p.{parent} IS NULL" + (f" OR p.{parent} = 0" if sentinel else "")
    return _REACH.format(t=t, id=id_, parent=parent, root=root, croot=croot, proot=proot)


EMPLOYEE_BRIDGE_SQL = (
    "WITH RECURSIVE"
    + _reach("employees", "employee_id", "supervisor_id")
    + """
SELECT e.employee_id, e.name AS employee_name, e.jobtitle AS employee_job_title,
       u.anc AS supervisor_id, a.name AS supervisor_name, a.jobtitle AS supervisor_job_title,
       u.k::INTEGER AS level,
       (CASE WHEN u.k = 0 THEN NULL WHEN r.depth = 1 THEN 0 ELSE r.depth END)::INTEGER AS q_level
FROM up u JOIN reach r ON r.id = u.node
JOIN employees e ON e.employee_id = u.node
JOIN employees a ON a.employee_id = u.anc
"""
)

EMPLOYEE_LEVELS_SQL = (
    "WITH RECURSIVE"
    + _reach("employees", "employee_id", "supervisor_id")
    + """
SELECT e.employee_id, e.name AS employee_name, e.jobtitle AS employee_job_title,
       p.employee_id AS supervisor_id, p.name AS supervisor_name, p.jobtitle AS supervisor_job_title,
       r.depth::INTEGER AS level
FROM reach r JOIN employees e ON e.employee_id = r.id
LEFT JOIN employees p ON r.depth > 0 AND p.employee_id = e.supervisor_id
"""
)

EMPLOYEE_EDGES_SQL = """
SELECT e.employee_id, e.name AS employee_name, e.jobtitle AS job_title, e.supervisor_id,
       s.name AS supervisor_name, s.jobtitle AS supervisor_job_title
FROM employees e LEFT JOIN employees s ON e.supervisor_id = s.employee_id
"""

LEGACY_EMPLOYEE_BRIDGE_SQL = (
    "WITH RECURSIVE"
    + _reach("employees", "employee_id", "supervisor_id", sentinel=True)
    + """
SELECT e.employee_id, e.name AS employee_name, e.jobtitle AS employee_job_title,
       CASE WHEN u.k > 0 THEN u.anc WHEN r.depth = 0 THEN 0 ELSE e.supervisor_id END AS supervisor_id,
       CASE WHEN u.k > 0 THEN a.name WHEN r.depth = 0 THEN NULL ELSE d.name END AS supervisor_name,
       CASE WHEN u.k > 0 THEN a.jobtitle WHEN r.depth = 0 THEN NULL ELSE d.jobtitle END AS supervisor_job_title,
       u.k::INTEGER AS level,
       (CASE WHEN u.k = 0 THEN 0 WHEN r.depth = 1 THEN 0 ELSE r.depth END)::INTEGER AS q_level
FROM up u JOIN reach r ON r.id = u.node
JOIN employees e ON e.employee_id = u.node
JOIN employees a ON a.employee_id = u.anc
LEFT JOIN employees d ON r.depth > 0 AND d.employee_id = e.supervisor_id
"""
)

LEGACY_EMPLOYEE_LEVELS_SQL = (
    "WITH RECURSIVE"
    + _reach("employees", "employee_id", "supervisor_id", sentinel=True)
    + """
SELECT e.employee_id, e.name AS employee_name, e.jobtitle AS employee_job_title,
       CASE WHEN r.depth = 0 THEN 0 ELSE e.supervisor_id END AS supervisor_id,
       p.name AS supervisor_name, p.jobtitle AS supervisor_job_title,
       r.depth::INTEGER AS level
FROM reach r JOIN employees e ON e.employee_id = r.id
LEFT JOIN employees p ON r.depth > 0 AND p.employee_id = e.supervisor_id
"""
)

LOCATION_BRIDGE_SQL = (
    "WITH RECURSIVE"
    + _reach("locations", "location_id", "parent_id")
    + """
SELECT n.location_id, n.name AS location, n.address,
       u.anc AS parent_id, a.name AS parent_location, a.address AS parent_loc_address,
       u.k::INTEGER AS level,
       (CASE WHEN u.k = 0 THEN NULL WHEN r.depth = 1 THEN 0 ELSE r.depth END)::INTEGER AS q_level
FROM up u JOIN reach r ON r.id = u.node
JOIN locations n ON n.location_id = u.node
JOIN locations a ON a.location_id = u.anc
"""
)

LOCATION_LEVELS_SQL = (
    "WITH RECURSIVE"
    + _reach("locations", "location_id", "parent_id")
    + """
SELECT n.location_id, n.name AS location, n.address,
       p.location_id AS parent_id, p.name AS parent_location, p.address AS parent_loc_address,
       (CASE WHEN r.depth = 0 THEN NULL ELSE r.depth END)::INTEGER AS level
FROM reach r JOIN locations n ON n.location_id = r.id
LEFT JOIN locations p ON r.depth > 0 AND p.location_id = n.parent_id
"""
)

LOCATION_EDGES_SQL = """
SELECT n.location_id, n.name AS location, n.address, n.parent_id,
       p.name AS parent_location, p.address AS parent_loc_address
FROM locations n LEFT JOIN locations p ON n.parent_id = p.location_id
"""

SUBSIDIARY_BRIDGE_SQL = (
    "WITH RECURSIVE"
    + _reach("subsidiaries", "subsidiary_id", "parent_id")
    + """
SELECT n.subsidiary_id, n.full_name, u.anc AS parent_id,
       CASE WHEN u.k = 0 THEN n.full_name ELSE a.name END AS parent_full_name,
       u.k::INTEGER AS level,
       (CASE WHEN u.k = 0 THEN NULL WHEN r.depth = 1 THEN 0 ELSE r.depth END)::INTEGER AS q_level
FROM up u JOIN reach r ON r.id = u.node
JOIN subsidiaries n ON n.subsidiary_id = u.node
JOIN subsidiaries a ON a.subsidiary_id = u.anc
"""
)

SUBSIDIARY_LEVELS_SQL = (
    "WITH RECURSIVE"
    + _reach("subsidiaries", "subsidiary_id", "parent_id")
    + """
SELECT n.subsidiary_id, n.full_name, p.subsidiary_id AS parent_id, p.name AS parent_full_name,
       (CASE WHEN r.depth = 0 THEN NULL ELSE r.depth END)::INTEGER AS level
FROM reach r JOIN subsidiaries n ON n.subsidiary_id = r.id
LEFT JOIN subsidiaries p ON r.depth > 0 AND p.subsidiary_id = n.parent_id
"""
)

SUBSIDIARY_EDGES_SQL = """
SELECT n.subsidiary_id, n.full_name, n.parent_id, p.name AS parent_full_name
FROM subsidiaries n LEFT JOIN subsidiaries p ON n.parent_id = p.subsidiary_id
"""

CLASS_BRIDGE_SQL = (
    "WITH RECURSIVE"
    + _reach("classes", "class_id", "parent_id")
    + """
SELECT n.class_id, n.name AS class_name, u.anc AS ancestor_id, a.name AS ancestor_name,
       u.k::INTEGER AS level,
       (CASE WHEN u.k = 0 THEN NULL WHEN r.depth = 1 THEN 0 ELSE r.depth END)::INTEGER AS q_level
FROM up u JOIN reach r ON r.id = u.node
JOIN classes n ON n.class_id = u.node
JOIN classes a ON a.class_id = u.anc
"""
)

EMPLOYEE_LEVEL_COUNTS_SQL = (
    "WITH RECURSIVE"
    + _reach("employees", "employee_id", "supervisor_id")
    + """
SELECT depth::INTEGER AS level, count(*)::BIGINT AS nodes,
       (SELECT max(depth) FROM reach)::INTEGER AS max_level
FROM reach GROUP BY depth
"""
)


def _cut(name: str, t: str, id_: str, parent: str) -> str:
    return f"""
SELECT '{name}' AS hierarchy, n.{id_} AS node_id, n.{parent} AS parent_id,
       CASE WHEN n.{id_} IN (SELECT id FROM orphaned_{name}) THEN 'orphan' ELSE 'cycle' END AS reason
FROM {t} n WHERE n.{id_} NOT IN (SELECT id FROM reach_{name})"""


def _cut_ctes(name: str, t: str, id_: str, parent: str) -> str:
    return f"""
reach_{name}(id) AS (
  SELECT {id_} FROM {t} WHERE {parent} IS NULL
  UNION ALL
  SELECT c.{id_} FROM {t} c JOIN reach_{name} r ON c.{parent} = r.id
),
orphaned_{name}(id) AS (
  SELECT {id_} FROM {t} WHERE {parent} IS NOT NULL AND {parent} NOT IN (SELECT {id_} FROM {t})
  UNION ALL
  SELECT c.{id_} FROM {t} c JOIN orphaned_{name} o ON c.{parent} = o.id
)"""


_TREES = (
    ("employee", "employees", "employee_id", "supervisor_id"),
    ("location", "locations", "location_id", "parent_id"),
    ("subsidiary", "subsidiaries", "subsidiary_id", "parent_id"),
    ("class", "classes", "class_id", "parent_id"),
)

UNREACHABLE_NODES_SQL = (
    "WITH RECURSIVE"
    + ",".join(_cut_ctes(*t) for t in _TREES)
    + "\n"
    + "\nUNION ALL".join(_cut(*t) for t in _TREES)
)
