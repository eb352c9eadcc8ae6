"""Audit folds on hand-made event logs with repeats and late arrivals."""

from __future__ import annotations

import datetime as dt

from wharf.operators import audit

T0 = dt.datetime(2015, 1, 1, 1, 0, 0)


def ev(eid, run, entity, mode, phase, event, minute, message=None):
    return (eid, run, entity, mode, phase, event, T0 + dt.timedelta(minutes=minute), None, message)


SCHEMA = (
    "event_id bigint, run_id bigint, entity string, run_mode string, phase string, event string, "
    "event_time timestamp_ntz, rows_affected bigint, message string"
)

EVENTS = [
    ev(1, 1, "VENDORS", "Normal", "extract", "start", 0),
    ev(2, 1, "VENDORS", "Normal", "extract", "end", 1),
    ev(3, 1, "VENDORS", "Normal", "load", "start", 2),
    ev(4, 1, "VENDORS", "Normal", "load", "error", 3, "boom"),
    ev(4, 1, "VENDORS", "Normal", "load", "error", 3, "boom"),
    ev(5, 1, "VENDORS", "Re-Process", "extract", "start", 10),
    ev(6, 1, "VENDORS", "Re-Process", "transform", "end", 20),
    ev(7, 1, "PURCHASE_ORDERS", "Normal", "extract", "end", 4),
    ev(8, 1, "CUSTOM_FORM", "Normal", "load", "end", 5),
    ev(9, 1, "CUSTOM_FORM", "Normal", "extract", "end", 0),
    ev(10, 2, "PURCHASE_ORDERS", "Normal", "extract", "end", 30),
    ev(11, 2, "PURCHASE_ORDERS", "Normal", "extract", "start", 29),
    ev(11, 2, "PURCHASE_ORDERS", "Normal", "extract", "start", 29),
]


def test_job_status_with_repeats_and_order(spark):
    df = spark.createDataFrame(EVENTS, SCHEMA)
    shuffled = spark.createDataFrame(list(reversed(EVENTS)), SCHEMA).repartition(5)
    a = sorted(map(tuple, audit.job_status(df).collect()))
    b = sorted(map(tuple, audit.job_status(shuffled).collect()))
    assert a == b
    status = {(r["run_id"], r["entity"], r["run_mode"]): r["job_status"] for r in audit.job_status(df).collect()}
    assert status[(1, "VENDORS", "Normal")] == "Error"
    assert status[(1, "VENDORS", "Re-Process")] == "SUCCESS"
    assert status[(1, "CUSTOM_FORM", "Normal")] == "SUCCESS"
    assert status[(2, "PURCHASE_ORDERS", "Normal")] == "In-Progress"


def test_gate_blocks_fact_of_a_run_with_a_failed_dimension(spark):
    gate = {(r["run_id"], r["entity"]): r["loadable"] for r in audit.fact_load_gate(spark.createDataFrame(EVENTS, SCHEMA)).collect()}
    assert gate == {
        (1, "VENDORS"): True,
        (1, "PURCHASE_ORDERS"): False,
        (1, "CUSTOM_FORM"): True,
        (2, "PURCHASE_ORDERS"): True,
    }


def test_failed_entities_and_last_success(spark):
    df = spark.createDataFrame(EVENTS, SCHEMA)
    failed = [tuple(r) for r in audit.failed_entities(df).collect()]
    assert failed == [(1, "VENDORS", "load", "boom", True)]
    last = {r["entity"]: (r["run_id"], r["run_mode"], r["successes"]) for r in audit.last_success(df).collect()}
    assert last == {"VENDORS": (1, "Re-Process", 1), "CUSTOM_FORM": (1, "Normal", 1)}


def test_message_log_has_one_row_per_error_event(spark):
    rows = audit.message_log(spark.createDataFrame(EVENTS, SCHEMA)).collect()
    assert len(rows) == 1 and rows[0]["message_type"] == "ERROR" and rows[0]["message_stage"] == "load"


def test_durations(spark):
    rows = {(r["run_id"], r["entity"], r["run_mode"], r["phase"]): (r["seconds"], r["failed"])
            for r in audit.phase_durations(spark.createDataFrame(EVENTS, SCHEMA)).collect()}
    assert rows[(1, "VENDORS", "Normal", "extract")] == (60, False)
    assert rows[(1, "VENDORS", "Normal", "load")] == (None, True)
    assert (1, "VENDORS", "Re-Process", "transform") not in rows


def test_reprocess_plan(spark):
    names = spark.createDataFrame([("VENDORS",), ("PURCHASE_ORDERS",), ("BOGUS",), ("VENDORS",)], "entity string")
    got = {r["entity"]: (r["kind"], r["previously_extracted"]) for r in audit.reprocess_plan(names, spark.createDataFrame(EVENTS, SCHEMA), 1).collect()}
    assert got == {"VENDORS": ("dimension", True), "PURCHASE_ORDERS": ("fact", True), "BOGUS": ("fact", False)}
