"""Groups by SuperMinHash against all pairs compared one by one, and what signatures estimate."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from wharf.llm.rolling import mixed
from wharf.llm.superminhash import group_near_copies, signatures


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 3:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + 3]) for i in range(len(words) - 2))


def groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, bool]]:
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_same_groups_as_all_pairs(docs, texts):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in group_near_copies(docs).collect()}
    assert found == groups(list(enumerate(texts)))


def test_groups_of_given_documents(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").where("doc_id is not null").distinct()
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in group_near_copies(table).collect()}
    assert found == groups([tuple(r) for r in table.collect()])


def test_empty_table_repeats_and_clashing_columns(docs, no_docs):
    assert group_near_copies(no_docs).count() == 0
    odd = docs.where("doc_id < 9").withColumns({"text_id": F.lit("y"), "found": F.lit(1), "kept": F.lit("x"), "bucket": F.lit(2)})
    found = group_near_copies(odd.unionByName(odd))
    assert found.count() == 18 and {r["text_id"] for r in found.collect()} == {"y"} and dict(found.dtypes)["kept"] == "boolean"


def test_signatures_estimate_similarity():
    a, b = np.arange(0, 1000, dtype=np.uint64), np.arange(250, 1250, dtype=np.uint64)
    text = np.repeat([0, 1, 2], [1000, 1000, 3])
    found = signatures(text, mixed(np.concatenate([a, b, a[:3]])), 3, 192)
    # 750 of 1250 are shared.
    assert abs(np.mean(found[0] == found[1]) - 0.6) < 0.12
    # Three shingles fill all slots too, each with ranks of its own.
    assert found.max() < np.uint64(192) << np.uint64(40) and len(set(found[2])) == 192
