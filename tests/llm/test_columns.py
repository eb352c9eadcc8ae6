"""Input columns named like the operators' own helper columns come through unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wharf.llm import benchmarks, licenses, near_copies, pii, quality, secrets, substrings, suffixes, superminhash, urls

HELPERS = [
    "id", "text_id", "first_id", "all_words", "n_copies", "body", "row", "found", "found0", "candidates", "blob", "key",
    "_id", "_text_id", "_blob", "_found0", "_candidates", "root", "tokens", "chars", "language", "fitting", "counts", "ngrams",
]


@pytest.fixture(scope="module")
def named(docs):
    return docs.select("doc_id", "text", "lang", *(F.concat(F.lit(name), "doc_id").alias(name) for name in HELPERS))


@pytest.mark.parametrize(
    "operator",
    ["secrets", "benchmarks", "suffixes", "urls", "near_copies", "substrings", "licenses", "pii", "quality", "superminhash"],
)
def test_clashing_names(spark, named, tmp_path, operator):
    apply = {
        "secrets": lambda: secrets.scan_versions(named, str(tmp_path / "ledger")),
        "benchmarks": lambda: benchmarks.find_benchmark_passages(named, named.select(F.col("doc_id").alias("item_id"), "text")),
        "suffixes": lambda: suffixes.remove_repeated_bytes(named),
        "urls": lambda: urls.judge_urls(named.withColumn("url", F.col("text")), urls.train_url_model(urls.labelled_urls(spark))),
        "near_copies": lambda: near_copies.link_near_copies(named),
        "substrings": lambda: substrings.remove_repeated_passages(named),
        "licenses": lambda: licenses.find_licenses(named),
        "pii": lambda: pii.find_pii(named, pii.train_pii_model(spark)),
        "quality": lambda: quality.judge_quality(named),
        "superminhash": lambda: superminhash.group_near_copies(named),
    }
    rows = apply[operator]().select("doc_id", *HELPERS).collect()
    assert len(rows) == named.count()
    assert all(r[name] == f"{name}{r['doc_id']}" for r in rows for name in HELPERS)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("texts_")]
