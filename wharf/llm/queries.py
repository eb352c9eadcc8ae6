"""Queries over the ``documents``, ``pages`` and ``benchmark`` tables of a folder.

Each takes ``(spark, folder)``, applies one operator of this package to the
whole table and returns one compact row for each input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm import benchmarks, collocations, licenses, mixing, near_copies, pii, quality, secrets, substrings, suffixes, superminhash, urls
from wharf.session import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, scanned into a new ledger."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.scan_versions(docs, fresh_folder(spark, "secret-ledger"))
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    base = F.filter("secrets", lambda x: x["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *(_count(F.col("secrets"), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in every document."""
    found = licenses.find_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.size("license_sentences").cast("long").alias("n_sentences"),
        F.array_join("licenses", ",").alias("licenses"),
        "reusable",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    return quality.judge_quality(docs).drop("text", "lang")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.words_taken(docs).drop("source")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for every page's URL, by a rule or else by the model."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    model = urls.train_url_model(urls.labelled_urls(spark))
    return urls.judge_urls(pages, model).select("page_id", "host", "path", "rule", "verdict", "block_probability")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = pii.find_pii(docs, pii.train_pii_model(spark))
    base = F.filter("pii", lambda x: x["kind"].isin(list(pii.BASE_KINDS)))
    return found.select(
        "doc_id",
        *(_count(F.col("pii"), kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("pii")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that an earlier document has already in a passage of 50 words."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return substrings.remove_repeated_passages(docs, keep_text=False)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that repeat anywhere in a string of 400 bytes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return suffixes.remove_repeated_bytes(docs, keep_bytes=False)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return near_copies.link_near_copies(docs).select("doc_id", "n_shingles", "component_id")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands verbatim in the benchmark, and in which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = benchmarks.find_benchmark_passages(docs, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("benchmark_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_copy_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, found by signatures, and which document of it stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return superminhash.group_near_copies(docs).select("doc_id", "n_shingles", "component_id", "kept")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations.find_collocations(_table(spark, folder, "documents").select("text", "lang"))
