"""Repeated passages and bytes against a plain search for every window."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from wharf.llm.substrings import remove_repeated_passages
from wharf.llm.suffixes import remove_repeated_bytes


def digest(raw: bytes) -> str:
    return hashlib.sha256(raw).hexdigest()


def plain_passages(rows: list[tuple]) -> dict:
    seen, found = set(), {}
    for i, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [hash(tuple(words[k : k + 50])) for k in range(len(words) - 49)]
        cut = {j for k, w in enumerate(windows) if w in seen for j in range(k, k + 50)}
        seen.update(windows)
        kept = [w for j, w in enumerate(words) if j not in cut]
        found[i] = (len(words), len(cut), digest(" ".join(kept).encode()))
    return found


def plain_bytes(rows: list[tuple]) -> dict:
    starts = defaultdict(int)
    for _, text in rows:
        raw = (text or "").encode()
        for k in range(len(raw) - 399):
            starts[hash(raw[k : k + 400])] += 1
    found = {}
    for i, text in rows:
        raw, kept, spans, done = (text or "").encode(), [], 0, 0
        for k in range(len(raw) - 399):
            if starts[hash(raw[k : k + 400])] > 1:
                if k > done or not spans:
                    kept.append(raw[done:k])
                    spans += 1
                done = k + 400
        left = b"".join(kept) + raw[done:]
        found[i] = (len(raw), len(raw) - len(left), spans, digest(left))
    return found


@pytest.fixture(scope="module", params=["made", "given"])
def rows(request, spark, docs, small_dir):
    return docs if request.param == "made" else spark.read.parquet(f"{small_dir}/documents.parquet")


def test_passages(rows):
    found = remove_repeated_passages(rows).collect()
    plain = plain_passages([(r["doc_id"], r["text"]) for r in rows.collect()])
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in found} == plain


def test_bytes(rows):
    found = remove_repeated_bytes(rows).collect()
    plain = plain_bytes([(r["doc_id"], r["text"]) for r in rows.collect()])
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == plain


def test_empty_table(no_docs):
    assert remove_repeated_passages(no_docs).count() == remove_repeated_bytes(no_docs).count() == 0
