"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import re

import pytest

from wharf.llm.benchmarks import _suffix_array, find_benchmark_passages, without_benchmark_passages
from wharf.llm.rolling import SIGN_BYTES, block_words, in_blocks


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    own, hit, names = words(text), set(), set()
    places: dict[tuple, list[int]] = {}
    for n in {min(10, len(words(t))) for _, t in items} - {0}:
        for i in range(len(own) - n + 1):
            places.setdefault(tuple(own[i : i + n]), []).append(i)
    for name, body in items:
        item = words(body)
        n = min(10, len(item))
        for i in range(len(item) - n + 1 if n and name is not None else 0):
            for at in places.get(tuple(item[i : i + n]), []):
                hit.update(range(at, at + n))
                names.add(str(name))
    return len(own), len(hit), sorted(names)


@pytest.fixture(scope="module")
def items(texts):
    passage = texts[43].split()
    return [
        (1, " ".join(passage[70:95])), (2, " ".join(passage[80:88])), (10, "One, two-three!"), (3, None), (4, "..."),
        (5, "ab " * 12), (6, "X"), (7, " ".join(texts[0].split()[:11])), (7, "never seen anywhere"), (None, "one"), (11, "ä ö"),
    ]


@pytest.mark.parametrize("block_chars", [1_000_000, 100])
def test_same_hits_as_plain_search(spark, docs, texts, items, block_chars):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(docs, benchmark, block_chars=block_chars).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r["n_words"], r["n_hit"], r["benchmark_items"]) == searched(texts[r["doc_id"]], items), r["doc_id"]


def test_given_tables(spark, small_dir):
    docs, benchmark = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    items = [(r["item_id"], r["text"]) for r in benchmark.collect()]
    found = find_benchmark_passages(docs, benchmark).collect()
    assert any(r["n_hit"] for r in found)
    for r in found:
        assert (r["n_words"], r["n_hit"], r["benchmark_items"]) == searched(r["text"], items)


def test_clean_documents_stay_as_they_are(spark, docs, texts, no_docs, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    kept = without_benchmark_passages(docs, benchmark)
    assert kept.schema == docs.schema
    assert {r["doc_id"] for r in kept.collect()} == {i for i, t in enumerate(texts) if not searched(t, items)[1]}
    assert without_benchmark_passages(no_docs, benchmark).count() == 0
    assert without_benchmark_passages(docs, benchmark.limit(0)).count() == len(texts)


def test_blocks_of_few_words():
    for n in range(13):
        body = " ".join("abac"[i % 4] for i in range(n))
        for bodies in ([body], [body, "b"], ["a b " * 9, body]):
            found = block_words(*next(in_blocks(bodies)), SIGN_BYTES)
            order, left = _suffix_array(found, 10)
            suffixes = [tuple(found.values[i : i + left[i]].tolist())[:10] for i in order]
            assert suffixes == sorted(suffixes), (n, bodies)
