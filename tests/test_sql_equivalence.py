"""Library jobs against the same results written as DuckDB SQL, on the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from wharf.plans import audit_trail, entities, files, reports, runs, snapshots, trees
from wharf.streaming import feeds

CASES = [
    (snapshots.dim_currencies_load, entities.CURRENCIES_SNAPSHOT_SQL),
    (snapshots.dim_payment_terms_load, entities.PAYMENT_TERMS_SNAPSHOT_SQL),
    (snapshots.dim_subsidiaries_load, entities.SUBSIDIARIES_SNAPSHOT_SQL),
    (snapshots.dim_classes_load, entities.CLASSES_SNAPSHOT_SQL),
    (snapshots.dim_vendors_load, entities.VENDORS_SNAPSHOT_SQL),
    (snapshots.dim_employees_load, entities.EMPLOYEES_SNAPSHOT_SQL),
    (snapshots.dim_items_load, entities.ITEMS_SNAPSHOT_SQL),
    (snapshots.dim_locations_load, entities.LOCATIONS_SNAPSHOT_SQL),
    (snapshots.dim_tax_items_load, entities.TAX_ITEMS_SNAPSHOT_SQL),
    (snapshots.po_fact_incremental_load, entities.PURCHASE_ORDERS_EXTRACT_SQL),
    (snapshots.po_fact_reprocess, entities.PURCHASE_ORDERS_EXTRACT_SQL),
    (runs.post_load_transform, runs.CURRENT_PURCHASE_ORDERS_TYPED_SQL),
    (trees.employee_hierarchy_build, trees.EMPLOYEE_BRIDGE_SQL),
    (trees.employee_hierarchy_levels, trees.EMPLOYEE_LEVELS_SQL),
    (trees.legacy_employee_hierarchy_build, trees.LEGACY_EMPLOYEE_BRIDGE_SQL),
    (trees.location_hierarchy_build, trees.LOCATION_BRIDGE_SQL),
    (trees.subsidiary_hierarchy_build, trees.SUBSIDIARY_BRIDGE_SQL),
    (trees.subsidiary_hierarchy_levels, trees.SUBSIDIARY_LEVELS_SQL),
    (trees.class_hierarchy_bridge, trees.CLASS_BRIDGE_SQL),
    (trees.hierarchy_level_counts, trees.EMPLOYEE_LEVEL_COUNTS_SQL),
    (trees.hierarchy_unreachable_nodes, trees.UNREACHABLE_NODES_SQL),
    (audit_trail.job_status, audit_trail.JOB_STATUS_SQL),
    (audit_trail.failed_entities_report, audit_trail.FAILED_ENTITIES_SQL),
    (audit_trail.entity_last_success, audit_trail.LAST_SUCCESS_SQL),
    (audit_trail.fact_load_gate, audit_trail.FACT_LOAD_GATE_SQL),
    (audit_trail.load_row_reconciliation, audit_trail.ROW_RECONCILIATION_SQL),
    (reports.po_fact_enriched, reports.PO_FACT_ENRICHED_SQL),
    (reports.po_rollup_by_location_ancestor, reports.PO_ROLLUP_BY_LOCATION_SQL),
    (reports.po_fact_key_validation, reports.PO_KEY_VALIDATION_SQL),
    (reports.item_subsidiary_scope_counts, reports.SCOPE_COUNTS_SQL),
    (reports.step_row_counts, reports.STEP_ROW_COUNTS_SQL),
    (files.quoted_csv_write, files.VENDOR_TEXT_SQL),
    (files.recreate_and_insert, files.TOP_EMPLOYEE_LEVELS_SQL),
    (feeds.po_current_upsert, feeds.PO_CURRENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_profile_is_within_five_percent(spark, odd_dir):
    from compare import duck

    got = {r["column_name"]: r for r in reports.extract_profile_approx(spark, odd_dir).collect()}
    cols, rows = duck(odd_dir, "DESCRIBE SELECT * FROM transactions")
    for (name, *_rest) in rows:
        _, ((n, nulls, distinct),) = duck(
            odd_dir, f'SELECT count(*), count(*) - count("{name}"), count(DISTINCT "{name}") FROM transactions'
        )
        r = got[name]
        assert r["rows"] == n and r["nulls"] == nulls
        assert abs(r["distinct_approx"] - distinct) <= 0.05 * max(distinct, 1)
