"""Remove byte strings that repeat anywhere, by a depth-limited radix sort of all suffixes.

Suffixes are sorted only through their first ``depth`` bytes, one digit after
the other, and only groups of at least two suffixes go on to the next digit.
The groups that are left after the last digit are exactly the repeated strings.
Digits are hashes, so groups stand in no alphabetical order, which removing
repeats does not need.  Neighbouring suffixes mostly repeat together, so a row
stands for a run of them as long as possible:

1. The first digit is the piece of ``PIECE`` bytes with the smallest hash within
   the depth.  Runs of about a hundred neighbours share it.
2. The second digit is what ``STEP`` neighbours have in common.  They also carry a
   hash of all that they span: where that repeats, all of them do.
3. The last digit is the whole string.  It is needed only where a repeat begins
   or ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.rolling import BYTE_VALUES, Spans, in_batches, in_blocks, mixed
from wharf.llm.tables import distinct_texts, free_name, saved, splittable, text_id

DEPTH = 400
PIECE = 128
STEP = 32


def _smallest_ahead(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` keys from each position on: of two blocks' running minima."""
    n = len(keys) - width + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


class _Runs:
    """Runs of neighbouring suffixes of a block of texts that share their first digit."""

    def __init__(self, offsets: np.ndarray, raw: bytes, depth: int) -> None:
        values = BYTE_VALUES[np.frombuffer(raw, np.uint8)]
        self.spans = [Spans(values)]
        self._values = values
        self.first = self.last = self.pivot = self.text = np.zeros(0, np.int64)
        self.digit = np.zeros(0, np.int64)
        if len(values) < depth:
            return
        pieces = self.spans[0].at(slice(0, len(values) - PIECE + 1), PIECE)
        # The place in the low bits lets the first of equal pieces win, whatever stands around.
        low = np.uint64((1 << 30) - 1)
        keys = (pieces & ~low) | np.arange(len(pieces), dtype=np.uint64)
        pivot = (_smallest_ahead(keys, depth - PIECE + 1) & low).astype(np.int64)
        text = np.searchsorted(offsets[:, 0], np.arange(len(pivot)), side="right") - 1
        starts = np.flatnonzero(np.arange(len(pivot)) + depth <= offsets[text, 1])
        if not len(starts):
            return
        new = np.flatnonzero(np.diff(pivot[starts], prepend=-1) | (np.diff(text[starts], prepend=-1) != 0))
        self.first, self.last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
        self.pivot, self.text = pivot[self.first], text[self.first]
        self.digit = pieces[self.pivot].view(np.int64)

    def second(self) -> Spans:
        """Span hashes by another base, for 128 bits together."""
        return Spans(self._values, 1)


def _place_hash(text: np.ndarray, place: np.ndarray, seed: int) -> np.ndarray:
    """A hash of a place in a text; two seeds give 128 bits together."""
    return mixed(mixed(text + np.uint64(seed)) + place).view(np.int64)


def _first_digits(depth: int):
    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[dict]:
        for frame in frames:
            keys, done = frame["text_id"].to_numpy(), 0
            for offsets, raw in in_blocks(frame["body"]):
                runs = _Runs(offsets, raw, depth)
                yield {"digit": runs.digit, "text_id": keys[done + runs.text], "pivot": runs.pivot}
                done += len(offsets)

    return lambda frames: in_batches(parts(frames))


def _second_digits(depth: int):
    """Split runs whose first digit repeats into steps, aligned to the piece that gave the digit."""

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[dict]:
        for frame in frames:
            keys, done = frame["text_id"].to_numpy(), 0
            for offsets, raw in in_blocks(frame["body"]):
                runs = _Runs(offsets, raw, depth)
                live = np.flatnonzero(np.isin(runs.digit, np.concatenate(frame["digits"].iloc[done : done + len(offsets)].to_list())))
                first, last, pivot, text = (x[live] for x in (runs.first, runs.last, runs.pivot, runs.text))
                nearest, farthest = (pivot - last) // STEP, (pivot - first) // STEP
                n_steps = farthest - nearest + 1
                run = np.repeat(np.arange(len(live)), n_steps)
                step = np.arange(len(run)) - np.repeat(np.cumsum(n_steps) - n_steps, n_steps) + nearest[run]
                high_end = pivot[run] - step * STEP
                low_end = high_end - (STEP - 1)
                begin, end = offsets[text[run]].T
                whole = (low_end >= begin) & (high_end + depth <= end)
                span_start, span_length = np.where(whole, low_end, 0), np.where(whole, STEP - 1 + depth, 0)
                # What reaches over the text's ends equals nothing else.
                own = keys[done + text[run]].view(np.uint64), (high_end - begin).astype(np.uint64)
                yield {
                    "common": runs.spans[0].at(high_end, depth - STEP + 1).view(np.int64),
                    "high": np.where(whole, runs.spans[0].at(span_start, span_length).view(np.int64), _place_hash(*own, 1)),
                    "low": np.where(whole, runs.second().at(span_start, span_length).view(np.int64), _place_hash(*own, 2)),
                    "text_id": keys[done + text[run]],
                    # Two runs can each hold a part of one step, which does not make it a repeat.
                    "step": (high_end - begin).astype(np.int32),
                    "first": (np.maximum(low_end, first[run]) - begin).astype(np.int32),
                    "last": (np.minimum(high_end, last[run]) - begin).astype(np.int32),
                }
                done += len(offsets)

    return lambda frames: in_batches(parts(frames))


def _last_digits(depth: int):
    """Hash the whole string of every suffix in the ranges that are still open."""

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[dict]:
        for frame in frames:
            for key, body, ranges in frame.itertuples(index=False):
                values = BYTE_VALUES[np.frombuffer(body.encode(), np.uint8)]
                starts = np.unique(np.concatenate([np.arange(r["first"], r["last"] + 1) for r in ranges]))
                high, low = (Spans(values, base).at(starts, depth).view(np.int64) for base in (0, 1))
                yield {"high": high, "low": low, "text_id": key, "first": starts.astype(np.int32)}

    return lambda frames: in_batches(parts(frames))


def _cut_rows(depth: int, keep_bytes: bool):
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, copies, body, ranges in frame.itertuples(index=False):
                raw = body.encode()
                found = sorted((r["first"], r["last"] + depth) for r in ranges) if ranges is not None else []
                if copies > 1 and len(raw) >= depth:
                    found = [(0, len(raw))]
                pieces, done, n_spans = [], 0, 0
                for start, end in found:
                    if start > done or not n_spans:
                        pieces.append(raw[done:start])
                        n_spans += 1
                    done = max(done, end)
                left = b"".join(pieces) + raw[done:]
                kept = left if keep_bytes else None
                rows.append((key, len(raw), len(raw) - len(left), n_spans, hashlib.sha256(left).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["text_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return cut


def remove_repeated_bytes(
    docs: DataFrame, depth: int = DEPTH, text: str = "text", keep_bytes: bool = True
) -> DataFrame:
    """Cut every byte covered by a string of ``depth`` UTF-8 bytes that also starts anywhere else.

    Elsewhere may be the same text, and occurrences may overlap; no match
    crosses the end of a text.  Returns every input row without its text, with
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs cut out), ``kept_sha256`` and, if
    ``keep_bytes``, ``kept`` as binary, since a cut can split a character.  Input
    columns of these names are replaced.

    NULL and empty texts have no bytes.  Repeated rows are copies of each other,
    so all of them lose everything if they are long enough.
    """
    if depth < PIECE + STEP:
        raise ValueError(f"depth must be at least {PIECE + STEP} bytes")
    texts = distinct_texts(docs.select(F.lit(0).alias("id"), F.col(text).alias("text")), "id", "text")

    digits = saved(
        texts.select("text_id", "body").mapInPandas(_first_digits(depth), "digit long, text_id long, pivot long"),
        "first-digits",
    )
    place = F.xxhash64("text_id", "pivot")
    repeated = digits.groupBy("digit").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b")
    alive = digits.join(splittable(repeated), "digit").groupBy("text_id").agg(F.collect_set("digit").alias("digits"))

    steps = saved(
        texts.join(alive, "text_id")
        .select("text_id", "body", "digits")
        .mapInPandas(_second_digits(depth), "common long, high long, low long, text_id long, step int, first int, last int"),
        "second-digits",
    ).select("common", "high", "low", "text_id", "first", "last", F.xxhash64("text_id", "step").alias("place"))
    groups = (
        steps.groupBy("common")
        .agg(
            F.min("place").alias("a"), F.max("place").alias("b"),
            ((F.min("high") == F.max("high")) & (F.min("low") == F.max("low"))).alias("alike"),
        )
        .where("a < b")
    )
    steps = saved(steps.join(splittable(groups.select("common", "alike")), "common").drop("common"), "repeated-steps")
    spans = steps.where("not alike").groupBy("high", "low").agg(F.min("place").alias("a"), F.max("place").alias("b"))
    partly = saved(steps.where("not alike").join(splittable(spans), ["high", "low"]).drop("high", "low"), "mixed-steps")

    # One of several equal steps speaks for all of them.
    still_open = partly.where("a = b or place = a").groupBy("text_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    strings = saved(
        texts.join(still_open, "text_id")
        .select("text_id", "body", "ranges")
        .mapInPandas(_last_digits(depth), "high long, low long, text_id long, first int"),
        "last-digits",
    )
    place = F.xxhash64("text_id", "first")
    equal = strings.groupBy("high", "low").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b")
    found = (
        steps.where("alike")
        .select("text_id", "first", "last")
        .unionByName(partly.where("a < b").select("text_id", "first", "last"))
        .unionByName(
            strings.join(splittable(equal), ["high", "low"]).select("text_id", "first", F.col("first").alias("last"))
        )
        .groupBy("text_id")
        .agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    )
    cut = saved(
        texts.join(found, "text_id", "left")
        .select("text_id", "n_copies", "body", "ranges")
        .mapInPandas(
            _cut_rows(depth, keep_bytes),
            "text_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
        ),
        "bytes-cut",
    )
    counts = ["n_bytes", "n_removed", "n_spans"]
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in [text.lower(), *counts, "kept_sha256", "kept"]]
    key = free_name(docs, "text_id")
    return (
        docs.select(text_id(F.col(text)).alias(key), *own)
        .join(cut.withColumnRenamed("text_id", key), key, "left")
        .select(
            *own,
            *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
            F.coalesce("kept_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("kept_sha256"),
            *(["kept"] if keep_bytes else []),
        )
    )
