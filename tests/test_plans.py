"""Plan shape: filters reach the scan, columns are pruned, no Python runs per row."""

from __future__ import annotations

from wharf.plans import entities, reports, trees
from wharf.sources.tables import Sources


def plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def no_python(text: str) -> bool:
    return not any(k in text for k in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"))


def test_fact_filters_are_pushed_into_the_scan(spark, small_dir):
    p = plan(entities.purchase_orders(Sources(spark, small_dir), 1, "2015-01-01 00:00:00"))
    pushed = [line for line in p.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "EqualTo(transaction_type,Purchase Order)" in pushed[0]
    assert "GreaterThanOrEqual(date_last_modified,2015-01-01T00:00)" in pushed[0]
    assert no_python(p)


def test_enriched_report_reads_only_needed_columns(spark, small_dir):
    p = plan(reports.po_fact_enriched(spark, small_dir))
    schemas = [line for line in p.splitlines() if line.startswith("ReadSchema") and "transaction_id" in line]
    assert schemas and all("memo" not in s and "billaddress" not in s for s in schemas)
    assert no_python(p)


def test_no_python_in_extracts_and_hierarchies(spark, small_dir):
    src = Sources(spark, small_dir)
    for name, extract in entities.EXTRACTS.items():
        assert no_python(plan(extract(src, 1, None))), name
    assert no_python(plan(trees.employee_hierarchy_levels(spark, small_dir)))
    assert no_python(plan(reports.extract_profile_approx(spark, small_dir)))


def test_rollup_aggregates_before_joining_the_bridge(spark, small_dir):
    p = plan(reports.po_rollup_by_manager(spark, small_dir))
    assert no_python(p)
    assert p.count("HashAggregate") >= 4


def test_bridge_is_an_explode_of_the_walked_paths_without_joins(spark, small_dir):
    from wharf.operators import hierarchy as h
    from wharf.sources.tables import read_source

    _, w = h.walk_from_roots(read_source(spark, small_dir, "employees"), h.EMPLOYEE_TREE)
    p = plan(h.bridge(w, h.EMPLOYEE_TREE))
    assert "Generate" in p and "Join" not in p and no_python(p)
