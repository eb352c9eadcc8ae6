"""Reporting and validation jobs over the purchasing tables.

Current purchase orders are the latest version of each transaction (see
:mod:`wharf.operators.versions`).  Roll-ups through a hierarchy first
aggregate the orders per node (partial aggregation, so a node holding a
third of all orders costs one row per map task), then join the small
per-node totals to the bridge and aggregate per ancestor.  The fact never
meets the bridge row by row, and the bridge's hottest key (the root) only
ever meets per-node totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.operators import hierarchy as h
from wharf.operators.columns import filter_by_type
from wharf.operators.lookups import exclude, lookup
from wharf.operators.profile import profile_columns
from wharf.operators.validation import flag_missing_keys
from wharf.operators.versions import latest_versions
from wharf.plans import entities
from wharf.session import fresh_folder
from wharf.sources.tables import Sources, read_source


def current_purchase_orders(transactions: DataFrame) -> DataFrame:
    """One row per purchase order: its latest version."""
    return latest_versions(filter_by_type(transactions, "transaction_type", entities.PURCHASE_ORDER))


def po_fact_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current purchase orders with vendor, currency, subsidiary, terms and creator names."""
    src = Sources(spark, source_dir)
    po = current_purchase_orders(
        src.transactions.select(
            "transaction_id", "tranid", "transaction_type", "trandate", "date_last_modified", "status",
            "total_amount", "entity_id", "currency_id", "subsidiary_id", "payment_terms_id", "created_by_id",
        )
    )
    po = lookup(po, src.vendor_master, "entity_id", "vendor_id", {"vendor_name": "name"})
    po = lookup(po, src.currencies, "currency_id", "currency_id", {"currency": "currency_extid"})
    po = lookup(po, src.subsidiaries, "subsidiary_id", "subsidiary_id", {"subsidiary": "name"})
    po = lookup(po, src.payment_terms, "payment_terms_id", "payment_terms_id", {"payment_terms": "name"})
    po = lookup(po, src.employees, "created_by_id", "employee_id", {"created_by": "name"})
    return po.select(
        "transaction_id", "tranid", "trandate", "status", "total_amount",
        "vendor_name", "currency", "subsidiary", "payment_terms", "created_by",
    )


def rollup_through_bridge(
    facts: DataFrame, node_col: str, bridge: DataFrame, node_id: str, ancestor_id: str
) -> DataFrame:
    """``(ancestor, po_count, total_amount)`` over each ancestor's whole subtree."""
    per_node = facts.groupBy(F.col(node_col).alias("_node")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_amt")
    )
    pairs = bridge.select(F.col(node_id).alias("_node"), F.col(ancestor_id).alias("_anc"))
    joined = pairs.join(per_node, "_node", "left")
    return joined.groupBy("_anc").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("po_count"),
        F.sum("_amt").cast("decimal(38,2)").alias("total_amount"),
    )


def _rollup(spark, source_dir, table, spec: h.TreeSpec, fact_col, label_src, label_out):
    nodes = read_source(spark, source_dir, table)
    _, w = h.walk_from_roots(nodes, spec)
    bridge = h.bridge(w, spec)
    po = current_purchase_orders(
        read_source(spark, source_dir, "transactions").select(
            "transaction_id", "transaction_type", "date_last_modified", "status", fact_col, "total_amount"
        )
    )
    totals = rollup_through_bridge(po, fact_col, bridge, spec.node_id_name, spec.ancestor_id_name)
    labels = nodes.select(F.col(spec.id_col).alias("_anc"), F.col(label_src).alias(label_out))
    return totals.join(labels, "_anc", "inner").select(
        F.col("_anc").alias(spec.node_id_name), label_out, "po_count", "total_amount"
    )


def po_rollup_by_subsidiary_ancestor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and total of current purchase orders of every subsidiary and all subsidiaries below it."""
    return _rollup(spark, source_dir, "subsidiaries", h.SUBSIDIARY_TREE, "subsidiary_id", "full_name", "full_name")


def po_rollup_by_manager(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and total of current purchase orders created by each employee or anyone below them."""
    return _rollup(spark, source_dir, "employees", h.EMPLOYEE_TREE, "created_by_id", "name", "employee_name")


def po_rollup_by_location_ancestor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and total of current purchase orders of every location and all locations below it."""
    return _rollup(spark, source_dir, "locations", h.LOCATION_TREE, "location_id", "name", "location")


KEY_CHECKS = (
    ("entity_id", "vendor_master", "vendor_id"),
    ("currency_id", "currencies", "currency_id"),
    ("subsidiary_id", "subsidiaries", "subsidiary_id"),
    ("created_by_id", "employees", "employee_id"),
    ("payment_terms_id", "payment_terms", "payment_terms_id"),
    ("location_id", "locations", "location_id"),
)


def validate_purchase_order_keys(src: Sources) -> DataFrame:
    """Every purchase-order row with a ``failed_keys`` column (empty when clean)."""
    po = filter_by_type(src.transactions, "transaction_type", entities.PURCHASE_ORDER)
    checks = [(col, src.table(t), key) for col, t, key in KEY_CHECKS]
    return flag_missing_keys(po, checks)


def po_fact_key_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine purchase-order rows whose keys match no dimension row.

    One write splits the checked rows into ``quarantined=true`` (the
    failing rows, with the failing keys named) and ``quarantined=false``
    (the rows passed on); the quarantine partition is returned.
    """
    out = fresh_folder(spark, "po_fact_key_validation")
    checked = validate_purchase_order_keys(Sources(spark, source_dir))
    checked.withColumn("quarantined", F.col("failed_keys") != "").write.partitionBy("quarantined").parquet(out)
    # The schema is given because no rows leave no files.
    written = spark.read.schema(checked.schema.add("quarantined", T.BooleanType())).parquet(out)
    quarantine = written.where("quarantined")
    return quarantine.select("transaction_id", "date_last_modified", "failed_keys")


def item_subsidiary_scope_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subsidiary, map rows and distinct items in scope (items present, not tax items)."""
    src = Sources(spark, source_dir)
    links = src.item_subsidiary_map.join(src.item_master.select("item_id"), "item_id", "left_semi")
    links = exclude(links, "item_id", entities.custom_list(src, "tax_item"), "item_id")
    per_item = links.groupBy("subsidiary_id", "item_id").agg(F.count(F.lit(1)).alias("_n"))
    per_sub = per_item.groupBy("subsidiary_id").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_items")
    )
    subs = src.subsidiaries.select("subsidiary_id", "name")
    return subs.join(per_sub, "subsidiary_id", "left").select(
        "subsidiary_id",
        "name",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("map_rows"),
        F.coalesce(F.col("_items"), F.lit(0)).cast("bigint").alias("items"),
    )


def extract_profile_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and approximate distinct values of every transactions column."""
    return profile_columns(read_source(spark, source_dir, "transactions"))


RECONCILED_ENTITIES = (
    "CURRENCIES", "PAYMENT_TERMS", "SUBSIDIARIES", "CLASSES", "VENDORS", "EMPLOYEES", "ITEMS", "PURCHASE_ORDERS",
)


def step_row_counts(
    spark: SparkSession,
    source_dir: str,
    mark: dt.datetime | str | None = None,
    subsidiary_name: str = entities.DEFAULT_SUBSIDIARY,
    run_id: int = 1,
) -> DataFrame:
    """Rows each entity extract carries for ``mark``: the run's reconciliation record.

    All counts are one Spark job: a global count per extract plan, unioned.
    """
    src = Sources(spark, source_dir)
    out = None
    for entity in RECONCILED_ENTITIES:
        params = {"subsidiary_name": subsidiary_name} if entity == "ITEMS" else {}
        extract = entities.EXTRACTS[entity](src, run_id, mark, **params)
        counted = extract.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(entity).alias("entity"), "rows"
        )
        out = counted if out is None else out.unionByName(counted)
    return out


# The same results as DuckDB SQL, for the tests.

CURRENT_PO_CTE = """
po AS (
  SELECT * FROM (
    SELECT t.*, row_number() OVER (
             PARTITION BY transaction_id
             ORDER BY (date_last_modified IS NOT NULL) DESC, date_last_modified DESC NULLS LAST,
                      status DESC NULLS LAST) AS rn
    FROM transactions t WHERE transaction_type = 'Purchase Order'
  ) WHERE rn = 1
)"""

PO_FACT_ENRICHED_SQL = (
    "WITH"
    + CURRENT_PO_CTE
    + """
SELECT po.transaction_id, po.tranid, po.trandate, po.status, po.total_amount,
       v.name AS vendor_name, c.currency_extid AS currency, s.name AS subsidiary,
       pt.name AS payment_terms, e.name AS created_by
FROM po
LEFT JOIN vendor_master v ON po.entity_id = v.vendor_id
LEFT JOIN currencies c ON po.currency_id = c.currency_id
LEFT JOIN subsidiaries s ON po.subsidiary_id = s.subsidiary_id
LEFT JOIN payment_terms pt ON po.payment_terms_id = pt.payment_terms_id
LEFT JOIN employees e ON po.created_by_id = e.employee_id
"""
)


def _rollup_sql(t: str, id_: str, parent: str, fact_col: str, label: str, label_out: str) -> str:
    return f"""
WITH RECURSIVE
reach(id) AS (
  SELECT {id_} FROM {t} WHERE {parent} IS NULL
  UNION ALL
  SELECT c.{id_} FROM {t} c JOIN reach r ON c.{parent} = r.id
),
up(node, anc) AS (
  SELECT id, id FROM reach
  UNION ALL
  SELECT u.node, p.{parent} FROM up u JOIN {t} p ON p.{id_} = u.anc WHERE p.{parent} IS NOT NULL
),
{CURRENT_PO_CTE.strip()}
SELECT u.anc AS {id_}, a.{label} AS {label_out},
       count(po.transaction_id)::BIGINT AS po_count,
       CAST(sum(po.total_amount) AS DECIMAL(38,2)) AS total_amount
FROM up u JOIN {t} a ON a.{id_} = u.anc
LEFT JOIN po ON po.{fact_col} = u.node
GROUP BY u.anc, a.{label}
"""


PO_ROLLUP_BY_SUBSIDIARY_SQL = _rollup_sql("subsidiaries", "subsidiary_id", "parent_id", "subsidiary_id", "full_name", "full_name")
PO_ROLLUP_BY_MANAGER_SQL = _rollup_sql("employees", "employee_id", "supervisor_id", "created_by_id", "name", "employee_name")
PO_ROLLUP_BY_LOCATION_SQL = _rollup_sql("locations", "location_id", "parent_id", "location_id", "name", "location")

PO_KEY_VALIDATION_SQL = """
SELECT * FROM (
  SELECT t.transaction_id, t.date_last_modified,
         concat_ws(',',
           CASE WHEN t.entity_id IS NOT NULL AND t.entity_id NOT IN (SELECT vendor_id FROM vendor_master) THEN 'entity_id' END,
           CASE WHEN t.currency_id IS NOT NULL AND t.currency_id NOT IN (SELECT currency_id FROM currencies) THEN 'currency_id' END,
           CASE WHEN t.subsidiary_id IS NOT NULL AND t.subsidiary_id NOT IN (SELECT subsidiary_id FROM subsidiaries) THEN 'subsidiary_id' END,
           CASE WHEN t.created_by_id IS NOT NULL AND t.created_by_id NOT IN (SELECT employee_id FROM employees) THEN 'created_by_id' END,
           CASE WHEN t.payment_terms_id IS NOT NULL AND t.payment_terms_id NOT IN (SELECT payment_terms_id FROM payment_terms) THEN 'payment_terms_id' END,
           CASE WHEN t.location_id IS NOT NULL AND t.location_id NOT IN (SELECT location_id FROM locations) THEN 'location_id' END
         ) AS failed_keys
  FROM transactions t WHERE t.transaction_type = 'Purchase Order'
) WHERE failed_keys <> ''
"""

SCOPE_COUNTS_SQL = """
WITH links AS (
  SELECT m.subsidiary_id, m.item_id FROM item_subsidiary_map m
  WHERE m.item_id IN (SELECT item_id FROM item_master)
    AND NOT EXISTS (SELECT 1 FROM custom_lists t WHERE t.list_name = 'tax_item' AND t.item_id = m.item_id)
)
SELECT s.subsidiary_id, s.name,
       count(l.item_id)::BIGINT AS map_rows, count(DISTINCT l.item_id)::BIGINT AS items
FROM subsidiaries s LEFT JOIN links l ON l.subsidiary_id = s.subsidiary_id
GROUP BY s.subsidiary_id, s.name
"""

STEP_ROW_COUNTS_SQL = """
SELECT 'CURRENCIES' AS entity, count(*)::BIGINT AS rows FROM currencies WHERE date_last_modified >= TIMESTAMP '1900-01-01'
UNION ALL SELECT 'PAYMENT_TERMS', count(*) FROM payment_terms WHERE date_last_modified > TIMESTAMP '1900-01-01'
UNION ALL SELECT 'SUBSIDIARIES', count(*) FROM subsidiaries WHERE date_last_modified >= TIMESTAMP '1900-01-01'
UNION ALL SELECT 'CLASSES', count(*) FROM classes WHERE date_last_modified >= TIMESTAMP '1900-01-01'
UNION ALL SELECT 'VENDORS', count(*) FROM vendor_master v
  LEFT JOIN currencies c ON v.currency_id = c.currency_id
  LEFT JOIN subsidiaries s ON v.subsidiary = s.subsidiary_id
  LEFT JOIN (SELECT * FROM custom_lists WHERE list_name = 'line_of_business') l ON v.line_of_business_id = l.entry_id
  LEFT JOIN (SELECT * FROM custom_lists WHERE list_name = 'vendor_type') t ON v.vendor_type_id = t.entry_id
  WHERE v.date_last_modified >= TIMESTAMP '1900-01-01'
UNION ALL SELECT 'EMPLOYEES', count(*) FROM employees e
  JOIN subsidiaries s ON e.subsidiary_id = s.subsidiary_id
  LEFT JOIN employees a ON e.supervisor_id = a.employee_id
  LEFT JOIN employees b ON e.approver_id = b.employee_id
  LEFT JOIN classes c ON e.class_id = c.class_id
  LEFT JOIN locations l ON e.location_id = l.location_id
  LEFT JOIN (SELECT * FROM custom_lists WHERE list_name = 'department') d ON e.department_id = d.entry_id
  WHERE e.date_last_modified >= TIMESTAMP '1900-01-01'
UNION ALL SELECT 'ITEMS', (SELECT count(*) FROM (""" + entities.ITEMS_SNAPSHOT_SQL + """))
UNION ALL SELECT 'PURCHASE_ORDERS', count(*) FROM transactions
  WHERE transaction_type = 'Purchase Order' AND date_last_modified >= TIMESTAMP '1900-01-01'
"""
