"""Collocations against plain counting of every phrase."""

from __future__ import annotations

import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wharf.llm import collocations
from wharf.llm.collocations import find_collocations
from wharf.llm.tables import saved


def mined(rows: list[tuple[str | None, str | None]], min_count: int = 10, top: int = 2000) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        mine = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                mine.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for p, a in candidates.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], a)
        found = []
        for p, a in candidates.items():
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * longer[p] < 50 * a:
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return sorted(out)


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_given_documents(spark, request, folder):
    table = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet")
    expected = mined([(r["lang"], r["text"]) for r in table.collect()])
    assert len(expected) > 100
    assert sorted(map(tuple, find_collocations(table).collect())) == expected


def test_sample_that_proposes_nothing(spark, monkeypatch):
    # Every frequent phrase is a failure of the border, found by passes of growing length.
    monkeypatch.setattr(collocations, "SAMPLE_MIN", 1_000_000)
    rows = [("en", "New  York\tcity Hall! new york"), (None, "a b, a b a b.\nA b"), ("en", None), ("en", "x")] * 12 + [("de", "ä ß ä ß")] * 10
    found = find_collocations(spark.createDataFrame(rows, "lang string, text string")).collect()
    assert sorted(map(tuple, found)) == mined(rows)


def test_top_and_empty_table(docs, no_docs, texts):
    assert find_collocations(no_docs).count() == 0
    few = find_collocations(docs.withColumn("n", F.lit("clash")), min_count=3, top=4)
    langs = ["en", "de", None, "xx"]
    assert sorted(map(tuple, few.collect())) == mined([(langs[i % 4], t) for i, t in enumerate(texts)], 3, 4)


def test_blocks_of_a_task_are_counted_and_named_together(monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 16)
    frames = [pd.DataFrame({"lang": "en", "body": ["New \t york   city"] * 20})] * 3
    counts = pd.concat(collocations._counter(3)(iter(frames)))
    assert counts["n"].tolist() == [60] * 6
    every = SimpleNamespace(value=collocations.Filter(np.full(collocations.FILTER_BITS // 8, 255, np.uint8)))
    names = pd.concat(collocations._namer(3, every)(iter(frames)))
    assert sorted(names["phrase"]) == ["city", "new", "new york", "new york city", "york", "york city"]


def test_rows_are_moved_no_more_than_needed(spark, docs, monkeypatch):
    written = []

    def noted(df, name):
        with redirect_stdout(StringIO()) as plan:
            df.explain()
        table = saved(df, name)
        written.append((name, plan.getvalue().count("Exchange hashpartitioning"), table))
        return table

    monkeypatch.setattr(collocations, "saved", noted)
    phrases, _ = collocations.frequent_phrases(docs.select(F.lit("en").alias("lang"), F.col("text").alias("body")).where(F.length("body") > 0))
    # Counts go through one shuffle, rare phrases included, and nothing is named twice.
    assert written[0][:2] == ("phrases", 1)
    first, rest = (table for name, _, table in written if name == "phrases-named")
    assert 0 < rest.count() == first.where("phrase is null").count() < first.count() == phrases.count()
