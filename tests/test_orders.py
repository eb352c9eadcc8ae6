"""Purchase orders over time: made-up histories with late and undated changes, and the jobs against SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from test_loads import TX_COLS, source_folder, tx, warehouse
from wharf.operators import increments
from wharf.plans import loads, orders, runs
from wharf.sources import landing
from wharf.sources.tables import Sources

D = dt.datetime

CASES = [
    (orders.po_approval_chain, orders.APPROVAL_CHAIN_SQL),
    (orders.po_status_timeline, orders.STATUS_TIMELINE_SQL),
    (orders.po_month_end_order_book, orders.MONTH_END_ORDER_BOOK_SQL),
    (orders.po_source_reconciliation, orders.SOURCE_RECONCILIATION_SQL),
    (orders.po_repair_load, orders.REPAIR_LOAD_SQL),
    (runs.transform_step_log, runs.STEP_LOG_SQL),
    (runs.po_fact_reprocess_history, runs.REPROCESS_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def changing_source(spark, first, later):
    """``later`` holds (row, arrival) pairs."""
    root = source_folder(spark, first)
    rows = [(*row, arrived) for row, arrived in later]
    spark.createDataFrame(rows, f"{TX_COLS}, arrived_at timestamp_ntz").write.parquet(f"{root}/transaction_changes.parquet")
    return root


@pytest.fixture(scope="module")
def month(spark):
    first = [tx(1, D(2015, 12, 1)), tx(2, D(2015, 12, 31)), tx(3, None), tx(3, None)]
    later = [
        (tx(1, D(2016, 1, 3, 5), status="Closed"), D(2016, 1, 3, 6)),
        # Arrives after a later change was extracted, so behind the mark.
        (tx(2, D(2016, 1, 2), status="Closed"), D(2016, 1, 9)),
        (tx(4, D(2016, 1, 2), status="Open"), D(2016, 1, 9)),
        (tx(5, D(2016, 1, 20)), D(2016, 1, 20, 1)),
        (tx(5, D(2016, 1, 20)), D(2016, 1, 20, 1)),
        (tx(6, D(2016, 1, 31), kind="Invoice"), D(2016, 1, 31)),
        (tx(7, D(2016, 2, 1)), D(2016, 2, 2)),
    ]
    return changing_source(spark, first, later)


def test_missed_orders(spark, month):
    found = {r["transaction_id"]: r["finding"] for r in orders.po_source_reconciliation(spark, month).collect()}
    assert found == {2: "outdated", 3: "missing", 4: "missing", 7: "missing"}


def test_extracts_of_a_schedule_equal_single_runs(spark, month):
    versions = orders.all_versions(spark, month)
    schedule = [increments.Run(n, at) for n, at in ((1, D(2016, 1, 1)), (2, D(2016, 1, 4)), (3, D(2016, 1, 10)), (4, D(2016, 1, 11)))]
    together = orders.nightly_extracts(versions, increments.with_marks(versions, schedule))
    wh = warehouse(spark)
    for run in schedule:
        loads.load_fact(spark, wh, Sources(spark, month, run.at), run.run_id)
    alone = landing.read_landing(spark, wh.landing, "PURCHASE_ORDERS").select(*together.columns)
    assert sorted(map(str, together.collect())) == sorted(map(str, alone.collect()))


def test_nothing_is_missed_after_the_repair(spark, month):
    wh, versions = warehouse(spark), orders.all_versions(spark, month)
    schedule = increments.with_marks(versions, orders.NIGHTLY_RUNS)
    orders.land_nightly_runs(spark, wh, versions, schedule)

    def missed():
        landed = landing.read_landing(spark, wh.landing, "PURCHASE_ORDERS").select(
            F.col("transaction_id").cast("long"), F.to_timestamp_ntz("date_last_modified").alias("date_last_modified"), "status", F.lit(True).alias("loaded")
        )
        return increments.behind_source(versions.select("transaction_id", "date_last_modified", "status", F.lit(False).alias("loaded")).union(landed))

    before = landing.landed_partitions(spark, wh.landing, "PURCHASE_ORDERS").collect()
    orders.repair(spark, wh, versions, missed(), 33, dt.date(2016, 2, 1))
    assert missed().count() == 0
    after = landing.landed_partitions(spark, wh.landing, "PURCHASE_ORDERS").where("run_id < 33").collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
    final = {r["transaction_id"]: r["status"] for r in runs.final_orders(spark, wh).collect()}
    assert final == {1: "Closed", 2: "Closed", 3: "Open", 4: "Open", 5: "Open", 7: "Open"}


def test_timeline_of_a_returning_status(spark):
    first = [tx(1, D(2015, 1, 1), status="A"), tx(1, D(2015, 1, 2), status="A"), tx(1, None, status="Z"), tx(1, D(2015, 1, 3), status="B")]
    later = [(tx(1, D(2015, 1, 3), status="C"), D(2016, 1, 1)), (tx(1, D(2015, 1, 3, 0, 0, 9), status="A"), D(2016, 1, 2))]
    rows = orders.po_status_timeline(spark, changing_source(spark, first, later)).orderBy("valid_from").collect()
    assert [tuple(r)[1:] for r in rows] == [
        ("A", D(2015, 1, 1), D(2015, 1, 3), 172800, 2),
        ("C", D(2015, 1, 3), D(2015, 1, 3, 0, 0, 9), 9, 1),
        ("A", D(2015, 1, 3, 0, 0, 9), None, None, 1),
    ]


def test_order_book_fills_quiet_months(spark):
    root = changing_source(spark, [tx(1, D(2015, 1, 5), status="A"), tx(1, D(2015, 4, 1), status="B")], [])
    rows = sorted((str(r["month"]), r["status"], r["orders"], r["total_amount"]) for r in orders.po_month_end_order_book(spark, root).collect())
    assert rows == [("2015-01-01", "A", 1, None), ("2015-02-01", "A", 1, None), ("2015-03-01", "A", 1, None), ("2015-04-01", "B", 1, None)]


def test_failed_transform_is_made_up_for(spark):
    wh = warehouse(spark)

    def unavailable(spark, rows, path):
        raise OSError("made-up outage for the test")

    for run_id, day in ((1, 1), (2, 2), (3, 3)):
        src = Sources(spark, source_folder(spark, [tx(run_id, D(2015, 6, day))]))
        status = runs.nightly_load(spark, wh, src, run_id, dimensions=(), publish=unavailable if run_id == 2 else None)
        assert status.first()["job_status"] == ("Error" if run_id == 2 else "SUCCESS")
    final = runs.final_orders(spark, wh).collect()
    assert sorted((r["transaction_id"], r["RunID"], r["published_run"]) for r in final) == [(1, 1, 1), (2, 2, 3), (3, 3, 3)]
    # Taken in once: another transform finds nothing to do.
    assert loads.loads_to_take_in(spark, wh, "PURCHASE_ORDERS").count() == 0


def test_profiles_are_within_five_percent(spark, odd_dir):
    got = {(r["run_date"], r["column_name"]): r for r in orders.extract_profile_history(spark, odd_dir).collect()}
    assert len(got) == 32 * 27
    cols, rows = duck(odd_dir, orders.PROFILE_HISTORY_SQL)
    for day, column, distinct, so_far in rows:
        r = got[(day, column)]
        assert abs(r["distinct_approx"] - distinct) <= 0.05 * distinct and abs(r["distinct_so_far"] - so_far) <= 0.05 * so_far


def test_no_orders_at_all(spark):
    root = changing_source(spark, [tx(1, D(2015, 1, 1), kind="Invoice")], [])
    for job in (orders.po_status_timeline, orders.po_month_end_order_book, orders.po_source_reconciliation, runs.post_load_transform):
        assert job(spark, root).count() == 0
    assert {r["rows"] for r in orders.extract_profile_history(spark, root).collect()} == {0}
