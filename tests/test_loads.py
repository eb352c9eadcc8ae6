"""Loads, landing, staging and marks on small hand-made source tables."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from wharf.plans import entities, loads
from wharf.plans.loads import Warehouse
from wharf.sources import landing, staging
from wharf.sources.tables import Sources

TX_COLS = (
    "transaction_id bigint, tranid string, transaction_number string, transaction_type string, "
    "transaction_extid string, entity_id bigint, currency_id bigint, exchange_rate double, "
    "payment_terms_id bigint, location_id bigint, subsidiary_id bigint, created_by_id bigint, "
    "po_approver_id bigint, custom_form_id bigint, status string, approval_status string, closed string, "
    "incoterm string, trandate timestamp_ntz, create_date timestamp_ntz, due_date timestamp_ntz, "
    "date_last_modified timestamp_ntz, total_amount decimal(18,2), memo string, billaddress string, "
    "shipaddress string, special_instructions string"
)


def tx(i, modified, kind="Purchase Order", status="Open", memo="m"):
    return (i, f"PO{i}", str(i), kind, None, 1, 1, 1.0, None, None, 1, 1, None, None, status, None, None,
            None, dt.datetime(2015, 1, 1), dt.datetime(2015, 1, 1), None, modified, None, memo, None, None, None)


def source_folder(spark, transactions):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(transactions, TX_COLS).write.parquet(f"{root}/transactions.parquet")
    return root


def warehouse(spark) -> Warehouse:
    from wharf.session import fresh_folder

    return Warehouse(fresh_folder(spark, "test"))


MARK = dt.datetime(2015, 6, 1)


def test_increment_bounds_and_null_times(spark):
    rows = [
        tx(1, MARK - dt.timedelta(seconds=1)),
        tx(2, MARK),
        tx(3, MARK + dt.timedelta(days=1), memo="a\r\nb"),
        tx(4, None),
        tx(5, MARK, kind="purchase order"),
        tx(6, MARK, kind="Purchase Order "),
    ]
    src = Sources(spark, source_folder(spark, rows))
    got = entities.purchase_orders(src, 9, MARK).collect()
    assert sorted(r["transaction_id"] for r in got) == ["2", "3"]
    assert {r["memo"] for r in got} == {"m", "ab"} and {r["RunID"] for r in got} == {9}


def test_fact_load_commits_mark_after_load_and_rerun_is_idempotent(spark):
    rows = [tx(1, MARK), tx(2, MARK + dt.timedelta(hours=1)), tx(2, MARK + dt.timedelta(hours=1))]
    src = Sources(spark, source_folder(spark, rows))
    wh = warehouse(spark)
    first = loads.load_fact(spark, wh, src, 1)
    assert first.rows == 3 and first.new_mark == MARK + dt.timedelta(hours=1)
    assert loads.committed_mark(spark, wh.marks, "PURCHASE_ORDERS") == first.new_mark

    def broken(s, df, path):
        raise RuntimeError("made-up staging outage for the test")

    with pytest.raises(RuntimeError):
        loads.load_fact(spark, wh, src, 2, stage=broken)
    assert loads.committed_mark(spark, wh.marks, "PURCHASE_ORDERS") == first.new_mark
    assert staging.read_table(spark, wh.staging("PURCHASE_ORDERS")).count() == 3

    for _ in range(2):
        again = loads.load_fact(spark, wh, src, 2)
        assert again.rows == 2
    assert staging.read_table(spark, wh.staging("PURCHASE_ORDERS")).count() == 2
    parts = {(r["run_id"], r["rows"]) for r in landing.landed_partitions(spark, wh.landing, "PURCHASE_ORDERS").collect()}
    assert parts == {(1, 3), (2, 2)}
    assert loads.read_events(spark, wh.log).where(F.col("event") == "error").count() == 1


def test_empty_increment_changes_nothing(spark):
    src = Sources(spark, source_folder(spark, [tx(1, MARK)]))
    wh = warehouse(spark)
    loads.load_fact(spark, wh, src, 1)
    later = MARK + dt.timedelta(days=30)
    res = loads.load_fact(spark, wh, src, 2, mark=later)
    assert res.rows == 0 and res.new_mark == later
    assert loads.committed_mark(spark, wh.marks, "PURCHASE_ORDERS") == MARK
    assert staging.read_table(spark, wh.staging("PURCHASE_ORDERS")).count() == 1


def test_exactly_one_changed_row_is_kept(spark):
    src = Sources(spark, source_folder(spark, [tx(1, MARK)]))
    wh = warehouse(spark)
    assert loads.load_fact(spark, wh, src, 1).rows == 1
    assert staging.read_table(spark, wh.staging("PURCHASE_ORDERS")).count() == 1


def test_snapshot_replacement_removes_missing_rows_and_keeps_definition(spark):
    path = warehouse(spark).staging("X")
    staging.replace_table(spark, spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string"), path)
    staging.replace_table(spark, spark.createDataFrame([(2, "b")], "k bigint, v string"), path)
    assert [tuple(r) for r in staging.read_table(spark, path).collect()] == [(2, "b")]
    with pytest.raises(ValueError):
        staging.replace_table(spark, spark.createDataFrame([(3,)], "other bigint"), path)
    assert staging.read_table(spark, path).count() == 1


def test_landing_rerun_replaces_only_its_partition(spark):
    root = warehouse(spark).landing
    df = spark.createDataFrame([(1,), (2,)], "x bigint")
    landing.write_landing(df, root, "E", dt.date(2016, 1, 4), 1)
    landing.write_landing(df, root, "E", dt.date(2016, 1, 5), 2)
    landing.write_landing(df.limit(1), root, "E", dt.date(2016, 1, 5), 2)
    parts = sorted((r["run_id"], r["rows"]) for r in landing.landed_partitions(spark, root, "E").collect())
    assert parts == [(1, 2), (2, 1)]
    plan = landing.read_landing(spark, root, "E", run_id=2)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "run_id" in plan


def test_marks_are_appended_never_updated(spark):
    wh = warehouse(spark)
    cands = spark.createDataFrame([("F", MARK + dt.timedelta(days=1))], "entity string, modified timestamp_ntz")
    marks = spark.createDataFrame([("F", MARK), ("G", MARK)], "entity string, mark timestamp_ntz")
    ok = spark.createDataFrame([("F",)], "entity string")
    got = {r["entity"]: tuple(r)[1:] for r in loads.propose_marks(cands, marks, ok).collect()}
    assert got == {"F": (MARK, MARK + dt.timedelta(days=1), True), "G": (MARK, MARK, False)}


def test_apply_steps_publishes_all_or_nothing(spark):
    path = warehouse(spark).table("t")
    staged = spark.createDataFrame([(1,), (2,)], "x bigint")
    res = loads.apply_steps(spark, staged, [("a", "SELECT x * 2 AS y FROM staged"), ("b", "SELECT y FROM a WHERE y > 2")], path)
    assert [r[0] for r in res.table.collect()] == [4] and res.step_rows == {"a": 2, "b": 1, "publish": 1}
    with pytest.raises(Exception):
        loads.apply_steps(spark, staged, [("a", "SELECT x FROM staged"), ("b", "SELECT nope FROM a")], path)
    assert [r[0] for r in staging.read_table(spark, path).collect()] == [4]


def test_reprocess_overwrites_only_its_run(spark):
    from wharf.plans.runs import reprocess

    rows = [tx(1, MARK), tx(2, MARK + dt.timedelta(hours=1))]
    src = Sources(spark, source_folder(spark, rows))
    wh = warehouse(spark)
    loads.load_fact(spark, wh, src, 1, load_date=dt.date(2016, 1, 4))
    loads.load_fact(spark, wh, src, 2, load_date=dt.date(2016, 1, 5))
    plan = {r["entity"]: r["kind"] for r in reprocess(spark, wh, src, ["PURCHASE_ORDERS", "BOGUS"], 1).collect()}
    assert plan == {"PURCHASE_ORDERS": "fact", "BOGUS": "fact"}
    parts = sorted((str(r["load_date"]), r["run_id"], r["rows"]) for r in landing.landed_partitions(spark, wh.landing, "PURCHASE_ORDERS").collect())
    assert parts == [("2016-01-04", 1, 1), ("2016-01-05", 2, 1)]
    ev = loads.read_events(spark, wh.log)
    assert ev.where((F.col("run_mode") == "Re-Process") & (F.col("entity") == "BOGUS") & (F.col("event") == "error")).count() == 1
    assert ev.where((F.col("run_mode") == "Re-Process") & (F.col("phase") == "load") & (F.col("event") == "end")).count() == 1
    from wharf.operators import audit

    status = {(r["entity"], r["run_mode"]): r["job_status"] for r in audit.job_status(ev).collect()}
    assert status[("PURCHASE_ORDERS", "Re-Process")] == "SUCCESS" and status[("BOGUS", "Re-Process")] == "Error"


def test_final_table_keeps_orders_of_earlier_runs(spark):
    from wharf.plans.runs import nightly_load

    wh, later = warehouse(spark), MARK + dt.timedelta(days=1)
    for run_id, rows in enumerate([[tx(1, MARK), tx(2, MARK)], [tx(1, MARK - dt.timedelta(days=9)), tx(2, later), tx(3, later)]], 1):
        nightly_load(spark, wh, Sources(spark, source_folder(spark, rows)), run_id, dimensions=())
    final = staging.read_table(spark, wh.table("purchase_orders")).collect()
    assert sorted((r["transaction_id"], r["RunID"]) for r in final) == [(1, 1), (2, 2), (3, 2)]


def test_nightly_run_loads_every_entity_once(spark, small_dir):
    from wharf.plans.runs import nightly_load

    wh = warehouse(spark)
    src = Sources(spark, small_dir)
    status = {r["entity"]: r["job_status"] for r in nightly_load(spark, wh, src, 5).collect()}
    assert set(status) == set(entities.EXTRACTS) and set(status.values()) == {"SUCCESS"}
    for entity, extract in entities.EXTRACTS.items():
        expected = extract(src, 5, None)
        if entity == "PURCHASE_ORDERS":
            expected = extract(src, 5, loads.FULL_LOAD_MARK)
        staged = staging.read_table(spark, wh.staging(entity))
        assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, expected.collect())), entity
    current = staging.read_table(spark, wh.table("purchase_orders"))
    assert current.count() == current.select("transaction_id").distinct().count()


def test_typed_table_rejects_long_text_and_recreates_cleanly(spark):
    from wharf.sources.staging import insert_columns, recreate_table
    from wharf.session import fresh_folder

    where = fresh_folder(spark, "ddl")
    ddl = "employee_id BIGINT, employee_name VARCHAR(5), level INT"
    for _ in range(2):
        recreate_table(spark, "typed_levels_test", ddl, where)
        rows = spark.createDataFrame([(1, "Ann", 0)], "employee_id bigint, employee_name string, level int")
        insert_columns(spark, "typed_levels_test", rows, ["employee_id", "employee_name"])
        assert [tuple(r) for r in spark.table("typed_levels_test").collect()] == [(1, "Ann", None)]
    too_long = spark.createDataFrame([(2, "Annabelle", 0)], "employee_id bigint, employee_name string, level int")
    with pytest.raises(Exception):
        insert_columns(spark, "typed_levels_test", too_long, ["employee_id", "employee_name"])


def test_nightly_run_blocks_the_fact_after_a_failed_dimension(spark, small_dir):
    from wharf.plans.runs import nightly_load

    wh = warehouse(spark)
    src = Sources(spark, small_dir)
    status = {r["entity"]: r["job_status"] for r in nightly_load(spark, wh, src, 6, dimensions=("CURRENCIES", "NO_SUCH_DIMENSION")).collect()}
    assert status["CURRENCIES"] == "SUCCESS" and status["PURCHASE_ORDERS"] == "Error"
    assert not staging.committed_versions(spark, wh.staging("PURCHASE_ORDERS"))
    assert landing.landed_partitions(spark, wh.landing, "PURCHASE_ORDERS").count() == 1


def test_apply_steps_refuses_view_names_in_use(spark):
    path = warehouse(spark).table("t2")
    spark.range(1).createOrReplaceTempView("mine")
    try:
        with pytest.raises(ValueError):
            loads.apply_steps(spark, spark.range(2), [("mine", "SELECT * FROM staged")], path)
        assert spark.table("mine").count() == 1
    finally:
        spark.catalog.dropTempView("mine")


def test_empty_snapshot_and_rerun_on_a_later_day(spark):
    wh = warehouse(spark)
    log = loads.RunLog(spark, wh.log, 1)
    df = spark.createDataFrame([(1,), (2,)], "x bigint")
    loads.load_entity(spark, wh, "E", df, 1, dt.date(2016, 1, 4), log)
    loads.load_entity(spark, wh, "E", df.where("x > 1"), 1, dt.date(2016, 1, 5), log)
    assert landing.run_load_dates(spark, wh.landing, "E", 1) == [dt.date(2016, 1, 4)]
    assert [r["x"] for r in landing.read_landing(spark, wh.landing, "E").collect()] == [2]
    loads.load_entity(spark, wh, "E", df.where("x > 2"), 1, dt.date(2016, 1, 6), log)
    assert landing.read_landing(spark, wh.landing, "E").count() == 0
    assert staging.read_table(spark, wh.staging("E")).count() == 0


def test_run_landed_under_two_dates_is_replaced_whole(spark):
    wh = warehouse(spark)
    df = spark.createDataFrame([(1,), (2,)], "x bigint")
    for day in (4, 5):
        landing.write_landing(df, wh.landing, "E", dt.date(2016, 1, day), 1)
    loads.load_entity(spark, wh, "E", df.limit(1), 1, dt.date(2016, 1, 6), loads.RunLog(spark, wh.log, 1))
    assert landing.read_landing(spark, wh.landing, "E").count() == 1


def test_staging_write_that_fails_halfway_can_be_repeated(spark):
    path = warehouse(spark).staging("X")
    df = spark.range(4).repartition(2)
    staging.replace_table(spark, df, path)
    # A made-up fault in one row, after the write began.
    broken = df.select(F.when(F.col("id") == 3, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception):
        staging.replace_table(spark, broken, path)
    assert staging.read_table(spark, path).count() == 4
    staging.replace_table(spark, df.limit(1), path)
    assert staging.read_table(spark, path).count() == 1


def test_failed_upload_is_logged(spark, monkeypatch):
    wh = warehouse(spark)

    def unavailable(*args):
        raise OSError("made-up outage for the test")

    monkeypatch.setattr(loads, "_publish", unavailable)
    with pytest.raises(OSError):
        loads.load_entity(spark, wh, "E", spark.range(1), 1, dt.date(2016, 1, 4), loads.RunLog(spark, wh.log, 1))
    events = sorted((r["phase"], r["event"]) for r in loads.read_events(spark, wh.log).collect())
    assert events == [("extract", "end"), ("extract", "start"), ("upload", "error"), ("upload", "start")]
