"""Near copies against all pairs compared one by one."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from wharf.llm.components import components
from wharf.llm.near_copies import link_near_copies, without_near_copies


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_same_groups_as_all_pairs(docs, texts):
    found = link_near_copies(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == groups(list(enumerate(texts)))


def test_groups_of_given_documents(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_near_copies(table).collect()}
    assert found == groups([tuple(r) for r in table.collect()])


def test_one_document_of_each_group_stays(docs, texts):
    kept = without_near_copies(docs.unionByName(docs.where("doc_id < 9")))
    assert kept.columns == docs.columns
    expected = [i for i, (_, root) in groups(list(enumerate(texts))).items() if root == i]
    assert sorted(r["doc_id"] for r in kept.collect()) == expected


def test_empty_table_and_clashing_columns(docs, no_docs):
    assert link_near_copies(no_docs).count() == 0
    named = docs.limit(5).withColumn("component_id", F.lit("x")).withColumn("text_id", F.lit("y"))
    assert dict(link_near_copies(named).dtypes)["component_id"] == "bigint"


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = components(links.union(spark.createDataFrame([(500, 501), (7, 7)], "a long, b long"))).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(1, 200)} | {(501, 500)}
