"""Hierarchy walk: edge, level and bridge tables, unreachable nodes, guards."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wharf.operators import hierarchy as h

SPEC = h.TreeSpec(
    id_col="id",
    parent_col="parent",
    node_id_name="id",
    node_labels=(("name", "name"),),
    ancestor_id_name="ancestor",
    ancestor_labels=(("ancestor_name", "name"),),
)

SMALL = [(1, None), (2, 1), (3, 2), (4, 3), (5, None), (6, 99), (7, 8), (8, 7)]


def frame(spark, pairs):
    return spark.createDataFrame([(i, p, f"n{i}") for i, p in pairs], "id bigint, parent bigint, name string")


def test_bridge_of_the_small_forest(spark):
    t = h.flatten(frame(spark, SMALL), SPEC)
    got = sorted((r["id"], r["ancestor"], r["level"], r["q_level"]) for r in t.bridge.collect())
    assert got == sorted(
        [
            (1, 1, 0, None),
            (2, 2, 0, None), (2, 1, 1, 0),
            (3, 3, 0, None), (3, 2, 1, 2), (3, 1, 2, 2),
            (4, 4, 0, None), (4, 3, 1, 3), (4, 2, 2, 3), (4, 1, 3, 3),
            (5, 5, 0, None),
        ]
    )
    labels = {(r["id"], r["ancestor"]): (r["name"], r["ancestor_name"]) for r in t.bridge.collect()}
    assert labels[(4, 1)] == ("n4", "n1") and labels[(2, 2)] == ("n2", "n2")


def test_levels_and_edges(spark):
    t = h.flatten(frame(spark, SMALL), SPEC)
    levels = {r["id"]: (r["level"], r["ancestor"]) for r in t.levels.collect()}
    assert levels == {1: (0, None), 2: (1, 1), 3: (2, 2), 4: (3, 3), 5: (0, None)}
    edges = {r["id"]: (r["ancestor"], r["ancestor_name"]) for r in t.edges.collect()}
    assert len(edges) == 8 and edges[6] == (99, None) and edges[7] == (8, "n8") and edges[1] == (None, None)


def test_root_level_can_be_null(spark):
    spec = h.TreeSpec(**{**SPEC.__dict__, "root_level": None})
    _, w = h.walk_from_roots(frame(spark, SMALL), spec)
    levels = {r["id"]: r["level"] for r in h.levels(w, spec).collect()}
    assert levels[1] is None and levels[5] is None and levels[2] == 1


def test_unreachable_reasons(spark):
    cut = {r["node_id"]: r["reason"] for r in h.unreachable(frame(spark, SMALL + [(9, 6), (10, 7)]), SPEC).collect()}
    assert cut == {6: "orphan", 9: "orphan", 7: "cycle", 8: "cycle", 10: "cycle"}


def test_repeated_id_is_an_error(spark):
    with pytest.raises(ValueError):
        h.flatten(frame(spark, SMALL + [(3, 1)]), SPEC)


def test_empty_forest(spark):
    t = h.flatten(frame(spark, []), SPEC)
    assert t.bridge.count() == 0 and t.levels.count() == 0 and t.edges.count() == 0


def test_very_deep_chain(spark):
    n = 1500
    chain = [(1, None)] + [(i, i - 1) for i in range(2, n + 1)]
    _, w = h.walk_from_roots(frame(spark, chain), SPEC)
    assert {(r["id"], r["level"]) for r in h.levels(w, SPEC).collect()} == {(i, i - 1) for i in range(1, n + 1)}
    assert h.level_counts(w).where("nodes = 1 and max_level = 1499").count() == n


def test_legacy_rules(spark):
    spec = h.TreeSpec(**{**SPEC.__dict__, "root_sentinel": 0, "legacy_self_rows": True})
    t = h.flatten(frame(spark, [(1, 0), (2, 1), (3, 2), (4, None)]), spec)
    got = sorted((r["id"], r["ancestor"], r["level"], r["q_level"]) for r in t.bridge.collect())
    assert got == sorted(
        [(1, 0, 0, 0), (2, 1, 0, 0), (2, 1, 1, 0), (3, 2, 0, 0), (3, 2, 1, 2), (3, 1, 2, 2), (4, 0, 0, 0)]
    )
    levels = {r["id"]: (r["ancestor"], r["level"]) for r in t.levels.collect()}
    assert levels[1] == (0, 0) and levels[4] == (0, 0) and levels[3] == (2, 2)


def plain_walk(pairs):
    """Expected bridge: follow parents from each node until a root, or give up."""
    parent = dict(pairs)
    rows = set()
    for node in parent:
        chain, cur, seen = [node], node, {node}
        while parent.get(cur) is not None:
            cur = parent[cur]
            if cur not in parent or cur in seen:
                chain = None
                break
            seen.add(cur)
            chain.append(cur)
        if chain is None:
            continue
        d = len(chain) - 1
        for k, anc in enumerate(chain):
            rows.add((node, anc, k, None if k == 0 else (0 if d == 1 else d)))
    return rows


@settings(max_examples=6, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=1, max_value=40))
def test_random_forests_match_a_plain_walk(spark, seed, n):
    rnd = random.Random(seed)
    pairs = []
    for i in range(1, n + 1):
        roll = rnd.random()
        if roll < 0.15 or i == 1:
            pairs.append((i, None))
        elif roll < 0.2:
            pairs.append((i, n + 100))
        else:
            pairs.append((i, rnd.randint(1, n)))
    got = {(r["id"], r["ancestor"], r["level"], r["q_level"]) for r in h.flatten(frame(spark, pairs), SPEC).bridge.collect()}
    assert got == plain_walk(pairs)
