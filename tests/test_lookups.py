"""Lookup, scope and exclusion joins on small rows with odd keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from wharf.operators.lookups import exclude, lookup, required_lookup, role_lookups, scope


def test_left_lookup_keeps_misses_and_multiplies_repeated_keys(spark):
    facts = spark.createDataFrame([(1, 10), (2, None), (3, 99), (4, 30)], "id bigint, k bigint")
    dim = spark.createDataFrame([(10, "a"), (30, "c1"), (30, "c2"), (None, "null key")], "k bigint, name string")
    got = sorted(map(tuple, lookup(facts, dim, "k", "k", {"label": "name"}).collect()), key=str)
    assert got == sorted([(1, 10, "a"), (2, None, None), (3, 99, None), (4, 30, "c1"), (4, 30, "c2")], key=str)


def test_required_lookup_drops_rows_without_parent(spark):
    people = spark.createDataFrame([(1, 7), (2, None), (3, 8)], "employee_id bigint, subsidiary_id bigint")
    subs = spark.createDataFrame([(7, "Seven")], "subsidiary_id bigint, name string")
    got = [tuple(r) for r in required_lookup(people, subs, "subsidiary_id", "subsidiary_id", {"subsidiary_name": "name"}).collect()]
    assert got == [(1, 7, "Seven")]


def test_role_lookups_join_one_table_under_several_roles(spark):
    items = spark.createDataFrame([(1, 5, 6), (2, None, 5)], "item_id bigint, asset bigint, expense bigint")
    accounts = spark.createDataFrame([(5, "1000 Cash"), (6, "2000 Stock")], "entry_id bigint, label string")
    got = {r["item_id"]: (r["asset_account"], r["expense_account"]) for r in role_lookups(
        items, accounts, "entry_id", "label", {"asset_account": "asset", "expense_account": "expense"}).collect()}
    assert got == {1: ("1000 Cash", "2000 Stock"), 2: (None, "1000 Cash")}


def test_scope_keeps_one_row_per_matching_map_row_and_exclude_drops_tax_items(spark):
    items = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "item_id bigint, itemid string")
    mapping = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (2, 8), (3, 8), (4, 7)], "item_id bigint, subsidiary_id bigint")
    subs = spark.createDataFrame([(7, "Ember Inc."), (8, "Other")], "subsidiary_id bigint, name string")
    taxed = spark.createDataFrame([(4,), (None,), (99,)], "item_id bigint")
    kept = exclude(items, "item_id", taxed, "item_id")
    scoped = scope(kept, "item_id", mapping, "item_id", "subsidiary_id", subs, "subsidiary_id",
                   F.col("name") == "Ember Inc.", {"subsidiary_name": "name"})
    got = sorted((r["item_id"], r["subsidiary_name"]) for r in scoped.collect())
    assert got == [(1, "Ember Inc."), (1, "Ember Inc."), (2, "Ember Inc.")]
