"""Word shingles of texts, and the comparison of pairs of texts by their shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.rolling import Spans, block_words, in_blocks
from wharf.llm.tables import saved

#: Shingle hashes that a task keeps while it compares texts.
KEPT = 1 << 21
#: Pairs that one copy of a text is compared in; a text of more pairs is copied to several tasks.
PAIRS_PER_COPY = 256


def shingle_blocks(bodies: pd.Series, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """By blocks of texts: the number of the first text, then each shingle's text in the block and its hash."""
    done = 0
    for offsets, raw in in_blocks(bodies):
        words = block_words(offsets, raw.lower())
        starts = np.flatnonzero((words.place <= words.length - size) | ((words.place == 0) & (words.length < size)))
        hashes = Spans(words.values).at(starts, np.minimum(words.length[starts], size))
        yield done, words.text[starts], hashes
        done += len(offsets)


def _alike(size: int, percent: int):
    """Distance of each pair's sets, and whether they are alike.

    Pairs of a group mostly follow each other, so sets are kept until they fill ``KEPT`` hashes.
    """

    def shingle_set(body: str) -> np.ndarray:
        return np.unique(np.concatenate([h for _, _, h in shingle_blocks(pd.Series([body]), size)]))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, size_kept = {}, 0
        for frame in frames:
            found = []
            for a, b, body_a, body_b in frame.itertuples(index=False):
                for key, body in ((a, body_a), (b, body_b)):
                    if key not in kept:
                        if size_kept > KEPT:
                            kept, size_kept = {k: kept[k] for k in (a, b) if k in kept}, 0
                        kept[key] = shingle_set(body)
                        size_kept += len(kept[key])
                one, other = kept[a], kept[b]
                shared = len(np.intersect1d(one, other, assume_unique=True))
                union = len(one) + len(other) - shared
                found.append((a, b, 1 - shared / union, 100 * shared >= percent * union))
            yield pd.DataFrame(found, columns=["a", "b", "distance", "alike"])

    return compare


def compared_pairs(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``a``, ``b``, ``distance`` and ``alike`` (``percent`` of their union shared) for pairs of text ids.

    Very many pairs can have the same text ``b``.  It is copied for every ``PAIRS_PER_COPY`` of
    them, and each copy goes to a task with its own share of the pairs.
    """
    pairs = saved(pairs.select("a", "b"), "pairs")
    copies = pairs.groupBy("b").agg(F.floor(F.count("*") / PAIRS_PER_COPY).cast("int").alias("last"))
    one = texts.select(F.col("text_id").alias("a"), F.col("body").alias("body_a"))
    other = (
        texts.select(F.col("text_id").alias("b"), F.col("body").alias("body_b"))
        .join(copies, "b")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), "last")))
        .drop("last")
    )
    dealt = pairs.join(copies, "b").withColumn("copy", F.pmod(F.xxhash64("a"), F.col("last") + 1).cast("int")).drop("last")
    both = dealt.join(one, "a").join(other, ["b", "copy"]).select("a", "b", "body_a", "body_b")
    return saved(both.mapInPandas(_alike(size, percent), "a long, b long, distance double, alike boolean"), "compared")
