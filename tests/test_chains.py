"""Steps from a node up to a given ancestor, against a plain walk."""

from __future__ import annotations

import random

from wharf.operators.chains import steps_up


def plain_steps(parent: dict, start: int, goal: int) -> int | None:
    seen, at, steps = set(), start, 0
    while at is not None and at not in seen:
        if at == goal:
            return steps
        seen.add(at)
        at, steps = parent.get(at), steps + 1
    return None


def found(spark, links, pairs):
    nodes = spark.createDataFrame(links, "id long, up long")
    asked = spark.createDataFrame(pairs, "a long, b long")
    return sorted((tuple(r) for r in steps_up(nodes, asked, "id", "up", "a", "b").collect()), key=str)


def test_all_pairs_with_cycles_orphans_and_strangers(spark):
    rnd = random.Random(11)
    # 31-33 a cycle with a tail, 40 its own parent, 50 under an id that is no node.
    links = [(1, None)] + [(i, rnd.choice([i - 1, i // 2, 99 if i == 7 else 1])) for i in range(2, 20)]
    links += [(31, 32), (32, 33), (33, 31), (34, 33), (35, 34), (40, 40), (41, 40), (50, 98), (51, 50)]
    ids = [i for i, _ in links] + [98, 99, 777]
    pairs = [(a, b) for a in ids for b in ids]
    parent = dict(links)
    assert found(spark, links, pairs) == sorted(((a, b, plain_steps(parent, a, b)) for a, b in pairs), key=str)


def test_long_chain_and_repeated_pairs(spark):
    links = [(1, None)] + [(i, i - 1) for i in range(2, 1202)]
    assert found(spark, links, [(1201, 1), (1201, 1), (700, 3), (3, 700)]) == [(1201, 1, 1200), (1201, 1, 1200), (3, 700, None), (700, 3, 697)]


def test_nothing_to_search(spark):
    assert found(spark, [], [(1, 1), (1, 2)]) == [(1, 1, 0), (1, 2, None)]
    assert found(spark, [(1, None)], []) == []
