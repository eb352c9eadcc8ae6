"""Streaming jobs: repeated deliveries, restarts and batch splits."""

from __future__ import annotations

import datetime as dt
import tempfile

from wharf.operators import audit
from wharf.sources import staging
from wharf.streaming import feeds

SCHEMA = (
    "event_id bigint, run_id bigint, entity string, run_mode string, phase string, event string, "
    "event_time timestamp_ntz, rows_affected bigint, message string"
)
T0 = dt.datetime(2015, 1, 1)


def ev(eid, phase, event, minute):
    return (eid, 1, "VENDORS", "Normal", phase, event, T0 + dt.timedelta(minutes=minute), None, None)


def test_event_landing_and_status_survive_restarts_and_repeats(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = [ev(1, "extract", "start", 0), ev(2, "extract", "end", 5), ev(2, "extract", "end", 5)]
    later = [ev(2, "extract", "end", 5), ev(0, "extract", "start", -10), ev(3, "transform", "end", 30)]
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(f"{folder}/load_events.parquet")

    def run():
        feeds.land_unique_events(feeds.stream_table(spark, folder, "load_events"), f"{out}/events", f"{out}/ck1")
        feeds.publish_status(feeds.stream_table(spark, folder, "load_events"), f"{out}/status", f"{out}/ck2")

    run()
    run()
    spark.createDataFrame(later, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/load_events.parquet")
    run()
    landed = spark.read.parquet(f"{out}/events")
    assert sorted(r["event_id"] for r in landed.collect()) == [0, 1, 2, 3]
    status = staging.read_table(spark, f"{out}/status").collect()
    want = audit.job_status(spark.createDataFrame(first + later, SCHEMA)).collect()
    assert sorted(map(tuple, status)) == sorted(map(tuple, want))
    assert status[0]["extract_start"] == T0 - dt.timedelta(minutes=10)


TX = "transaction_id bigint, transaction_type string, date_last_modified timestamp_ntz, status string, memo string"


def test_change_stream_and_current_state_survive_restarts(spark):
    from wharf.operators.versions import latest_versions

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = [
        (1, "Purchase Order", T0, "Open", "a\nb"),
        (1, "Purchase Order", T0, "Open", "a\nb"),
        (2, "Purchase Order", None, "Open", None),
        (3, "Bill", T0, "Open", None),
    ]
    later = [(1, "Purchase Order", T0 + dt.timedelta(days=1), "Closed", "c"), (1, "Purchase Order", T0, "Open", "a\nb")]
    spark.createDataFrame(first, TX).coalesce(1).write.parquet(f"{folder}/transactions.parquet")

    def changes():
        return feeds.purchase_order_changes(feeds.stream_table(spark, folder, "transactions"), 7)

    def current():
        stream = feeds.stream_table(spark, folder, "transactions")
        feeds.merge_into_current(stream, f"{out}/current", f"{out}/ck2", spark.createDataFrame([], TX).columns)

    for _ in range(2):
        feeds.land_changes(changes(), f"{out}/changes", f"{out}/ck1")
        current()
    spark.createDataFrame(later, TX).coalesce(1).write.mode("append").parquet(f"{folder}/transactions.parquet")
    feeds.land_changes(changes(), f"{out}/changes", f"{out}/ck1")
    current()

    got = sorted((r["transaction_id"], r["status"], r["memo"]) for r in spark.read.parquet(f"{out}/changes").collect())
    assert got == [("1", "Closed", "c"), ("1", "Open", "ab")]
    state = sorted(map(tuple, staging.read_table(spark, f"{out}/current/current").collect()), key=str)
    want = sorted(map(tuple, latest_versions(spark.createDataFrame([r for r in first + later if r[1] == "Purchase Order"], TX)).collect()), key=str)
    assert state == want


def test_current_state_takes_changes_of_a_new_checkpoint(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    order = lambda key, day, status: (key, "Purchase Order", T0 + dt.timedelta(days=day), status, None)
    # The first checkpoint gets further than the second, which starts to count anew.
    deliveries = [("a", [order(1, 0, "Open")]), ("a", [order(2, 5, "Open")]), ("b", [order(1, 1, "Closed"), order(2, 1, "Old"), order(3, 0, "Open")])]
    for checkpoint, rows in deliveries:
        folder = f"{out}/{checkpoint}"
        spark.createDataFrame(rows, TX).coalesce(1).write.mode("append").parquet(f"{folder}/transactions.parquet")
        stream = feeds.stream_table(spark, folder, "transactions")
        feeds.merge_into_current(stream, f"{out}/orders", f"{out}/state-{checkpoint}", spark.createDataFrame([], TX).columns)
    state = staging.read_table(spark, f"{out}/orders/current").collect()
    assert sorted((r["transaction_id"], r["status"]) for r in state) == [(1, "Closed"), (2, "Open"), (3, "Open")]


def test_changes_differing_only_in_which_text_is_null_stay_apart(spark, small_dir):
    from pyspark.sql import functions as F

    po = spark.read.parquet(f"{small_dir}/transactions.parquet").where(
        "transaction_type = 'Purchase Order' and date_last_modified is not null"
    ).limit(1)
    bill = po.withColumn("billaddress", F.lit("x")).withColumn("shipaddress", F.lit(None).cast("string"))
    ship = po.withColumn("billaddress", F.lit(None).cast("string")).withColumn("shipaddress", F.lit("x"))
    assert feeds.purchase_order_changes(bill.union(ship).union(ship), 1).count() == 2


def test_streams_only_files_of_the_named_table(spark, tmp_path):
    import pandas as pd

    for i, name in enumerate(["orders", "orders_2", "orders_archive", "orders2"]):
        pd.DataFrame({"n": [i]}).to_parquet(tmp_path / f"{name}.parquet")
    stream = feeds.stream_table(spark, str(tmp_path), "orders")
    feeds.land_changes(stream, str(tmp_path / "out"), str(tmp_path / "state"))
    assert sorted(r["n"] for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [0, 1]
