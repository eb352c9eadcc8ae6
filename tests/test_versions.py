"""Latest-version reduction, batch merges and history appends."""

from __future__ import annotations

import datetime as dt
import random

from wharf.operators.versions import latest_versions, merge_latest, new_versions

D = dt.datetime
SCHEMA = "transaction_id bigint, date_last_modified timestamp_ntz, status string, amount int"
ROWS = [
    (1, D(2015, 1, 1), "Open", 1),
    (1, D(2015, 2, 1), "Closed", 2),
    (1, None, "Zzz", 3),
    (2, None, "A", 4),
    (2, None, "B", 5),
    (3, D(2015, 3, 1), "A", 6),
    (3, D(2015, 3, 1), "B", 7),
    (3, D(2015, 3, 1), "B", 7),
]


def test_latest_version_rules(spark):
    got = {r["transaction_id"]: r["amount"] for r in latest_versions(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got == {1: 2, 2: 5, 3: 7}


def test_merge_is_order_and_split_independent_and_idempotent(spark):
    want = sorted(map(tuple, latest_versions(spark.createDataFrame(ROWS, SCHEMA)).collect()))
    rnd = random.Random(3)
    for _ in range(3):
        rows = ROWS[:]
        rnd.shuffle(rows)
        cut = rnd.randint(0, len(rows))
        current = latest_versions(spark.createDataFrame(rows[:cut], SCHEMA))
        batch = spark.createDataFrame(rows[cut:], SCHEMA)
        merged = merge_latest(current, batch)
        twice = merge_latest(merged, batch)
        assert sorted(map(tuple, twice.collect())) == want


def test_new_versions_are_null_safe(spark):
    history = spark.createDataFrame([(2, None, "A", 4), (1, D(2015, 1, 1), "Open", 1)], SCHEMA)
    fresh = new_versions(spark.createDataFrame(ROWS, SCHEMA), history, ["transaction_id", "date_last_modified", "status"])
    keys = sorted((r[0], str(r[1]), r[2]) for r in fresh.collect())
    assert (2, "None", "A") not in keys and (1, "2015-01-01 00:00:00", "Open") not in keys
    assert len(keys) == 5
