"""Remove passages that an earlier document has already, found by difference-cover anchors.

Only word positions at certain remainders of ``PERIOD`` are hashed.  For any two
positions, some shift below the period takes both to such remainders, so every
passage of ``window`` words that two documents share also shares an aligned
anchor of ``window - PERIOD + 1`` words.  Around shared anchors, and only there,
the match is extended: whole windows are hashed and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.rolling import Spans, Words, block_words, in_batches, in_blocks
from wharf.llm.tables import distinct_texts, free_name, saved, splittable, text_id

PERIOD = 31
#: All differences modulo 31 occur between two of these remainders.
COVER = [1, 5, 11, 24, 25, 27]
IN_COVER = np.isin(np.arange(PERIOD), COVER)
WINDOW = 50


def _anchors(words: Words, spans: Spans, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers where an anchor starts, and the anchors' hashes; short texts have none."""
    length = window - PERIOD + 1
    fits = (words.length >= window) & (words.place <= words.length - length)
    at = np.flatnonzero(fits & IN_COVER[words.place % PERIOD])
    return at, spans.at(at, length).view(np.int64)


def _anchor_rows(window: int):
    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[dict]:
        for frame in frames:
            keys, done = frame["text_id"].to_numpy(), 0
            for offsets, raw in in_blocks(frame["body"]):
                words = block_words(offsets, raw)
                at, anchors = _anchors(words, Spans(words.values), window)
                yield {"anchor": anchors, "text_id": keys[done + words.text[at]]}
                done += len(offsets)

    return lambda frames: in_batches(parts(frames))


def _window_rows(window: int):
    """Hash all windows that hold a shared anchor."""

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[dict]:
        for frame in frames:
            keys, firsts, done = frame["text_id"].to_numpy(), frame["first_id"].to_numpy(), 0
            for offsets, raw in in_blocks(frame["body"]):
                words = block_words(offsets, raw)
                spans = Spans(words.values)
                at, anchors = _anchors(words, spans, window)
                # An anchor that one text shares is shared wherever it occurs.
                shared = np.concatenate(frame["shared"].iloc[done : done + len(offsets)].to_list())
                hit = at[np.isin(anchors, shared)]
                near = np.zeros(len(words.values) + 1, np.int32)
                np.add.at(near, np.maximum(hit - (PERIOD - 1), 0), 1)
                np.add.at(near, hit + 1, -1)
                starts = np.flatnonzero((np.cumsum(near)[:-1] > 0) & (words.place <= words.length - window))
                text = done + words.text[starts]
                yield {
                    "high": spans.at(starts, window).view(np.int64),
                    "low": Spans(words.values, 1).at(starts, window).view(np.int64),
                    "text_id": keys[text],
                    "first_id": firsts[text],
                    "start": words.place[starts].astype(np.int32),
                }
                done += len(offsets)

    return lambda frames: in_batches(parts(frames))


def _cut_rows(window: int, keep_text: bool):
    """Cut the words that the found windows cover."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, first, body, starts in frame.itertuples(index=False):
                # Splitting bytes splits at ASCII spaces only.
                words = body.encode().split()
                n_words = len(words)
                if starts is not None:
                    covered = np.zeros(n_words + 1, np.int32)
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, np.asarray(starts) + window, -1)
                    words = list(compress(words, np.cumsum(covered)[:-1] == 0))
                left = b" ".join(words)
                kept = left.decode() if keep_text else None
                rows.append((key, first, n_words, n_words - len(words), hashlib.sha256(left).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["text_id", "first_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return cut


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text", keep_text: bool = True
) -> DataFrame:
    """Cut every word inside a run of ``window`` words that also starts in a document with a smaller id.

    Returns every input row without its text, with ``n_words``, ``n_removed``,
    ``kept_sha256`` and, if ``keep_text``, ``kept``: the remaining words joined by
    single spaces.  Input columns of these names are replaced.  Windows are
    judged on the input, not on what is left.

    NULL and blank texts have no words.  Rows that repeat an id do not count as
    earlier than each other.  Ids count as whole
    numbers; a row whose id is NULL or no number comes after all others.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    last = (1 << 63) - 1
    number = F.coalesce(F.col(doc_id).try_cast("long"), F.lit(last))
    texts = distinct_texts(docs.select(number.alias("id"), F.col(text).alias("text")), "id", "text")

    anchors = texts.select("text_id", "body").mapInPandas(_anchor_rows(window), "anchor long, text_id long")
    anchors = saved(anchors, "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("text_id").alias("a"), F.max("text_id").alias("b")).where("a < b")
    near = anchors.join(splittable(shared), "anchor").groupBy("text_id").agg(F.collect_set("anchor").alias("shared"))
    windows = saved(
        texts.join(near, "text_id")
        .select("text_id", "first_id", "body", "shared")
        .mapInPandas(_window_rows(window), "high long, low long, text_id long, first_id long, start int"),
        "windows",
    )
    earliest = windows.groupBy("high", "low").agg(F.min("first_id").alias("a"), F.max("first_id").alias("b")).where("a < b")
    found = (
        windows.join(splittable(earliest), ["high", "low"])
        .where("first_id > a")
        .groupBy("text_id")
        .agg(F.collect_list("start").alias("starts"))
    )
    cut = saved(
        texts.join(found, "text_id", "left")
        .select("text_id", "first_id", "body", "starts")
        .mapInPandas(
            _cut_rows(window, keep_text),
            "text_id long, first_id long, n_words long, n_removed long, kept_sha256 string, kept string",
        ),
        "passages-cut",
    )
    added = ["n_words", "n_removed", "kept_sha256", "kept"]
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in [text.lower(), *added]]
    id_, key, first, all_words = (free_name(docs, name) for name in ("id", "text_id", "first_id", "all_words"))
    # A later copy of a text has all of its windows in the first one.
    copy = (F.col(id_) > F.col(first)) & (F.col(all_words) >= window)
    nothing = hashlib.sha256(b"").hexdigest()
    return (
        docs.select(number.alias(id_), text_id(F.col(text)).alias(key), *own)
        .join(cut.withColumnsRenamed({"text_id": key, "first_id": first, "n_words": all_words}), key, "left")
        .select(
            *own,
            F.coalesce(all_words, F.lit(0)).cast("long").alias("n_words"),
            F.when(copy, F.col(all_words)).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
            F.when(copy | F.col("kept_sha256").isNull(), nothing).otherwise(F.col("kept_sha256")).alias("kept_sha256"),
            *([F.when(copy, "").otherwise(F.coalesce("kept", F.lit(""))).alias("kept")] if keep_text else []),
        )
    )
