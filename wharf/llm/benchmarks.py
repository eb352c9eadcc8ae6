"""Benchmark decontamination: look up every benchmark suffix in suffix arrays of the documents.

Documents are read in shards of about a million bytes.  Each shard sorts the
suffixes of its words into an array, and binary search finds, for every suffix
of every benchmark item, the range of places where its first ``window`` words stand.
Matches that follow each other join into the longest verbatim passages.

Searching needs no shuffle: documents stay where they were read.  The benchmark
comes in blocks of bounded size, and each block is one pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.rolling import SIGN_BYTES, Words, block_words, in_blocks
from wharf.llm.tables import free_name, saved

WINDOW = 10
#: Text that one suffix array covers.
SHARD_BYTES = 1 << 20
#: Characters of benchmark text that one pass looks up.
BLOCK_CHARS = 2_000_000


def _windows(bodies: list[str], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different windows of the items as rows of word values, their lengths, and (window, item) pairs."""
    rows, lengths, items, done = [], [], [], 0
    for offsets, raw in in_blocks(bodies):
        words = block_words(offsets, raw.lower(), SIGN_BYTES)
        starts = np.flatnonzero((words.place <= words.length - window) | ((words.place == 0) & (words.length < window)))
        length = np.minimum(words.length[starts], window)
        padded = np.append(words.values, np.zeros(window, np.uint64))
        cells = padded[starts[:, None] + np.arange(window)]
        rows.append(np.where(np.arange(window) < length[:, None], cells, 0))
        lengths.append(length)
        items.append(done + words.text[starts])
        done += len(offsets)
    if not rows or not sum(map(len, rows)):
        return np.zeros((0, window), np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    # The length tells a short item from a longer one whose next word has the value 0.
    table = np.column_stack([np.concatenate(rows), np.concatenate(lengths).astype(np.uint64)])
    different, number = np.unique(table, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([number.ravel(), np.concatenate(items)]), axis=1)
    return different[:, :window], different[:, window].astype(np.int64), pairs[0], pairs[1]


def _suffix_array(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers in the order of the suffixes that start there, sorted through ``window`` words at least.

    Known ranks of the first words give the ranks of twice as many.  A suffix ends
    with its text, and an ended suffix comes first.  Also returns each word's number
    of words left in its text.
    """
    n = len(words.values)
    left = words.length - words.place
    _, rank = np.unique(words.values, return_inverse=True)
    rank, order, sorted_to = rank.ravel() + 1, np.argsort(rank.ravel(), kind="stable"), 1
    while sorted_to < window:
        ahead = np.zeros(n, np.int64)
        ahead[: max(n - sorted_to, 0)] = rank[sorted_to:]
        key = rank * (n + 2) + np.where(left > sorted_to, ahead, 0)
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
        sorted_to *= 2
    return order, left


def _search(
    words: Words, order: np.ndarray, left: np.ndarray, rows: np.ndarray, lengths: np.ndarray, past: bool
) -> np.ndarray:
    """For each window, the first place in the suffix array at or, if ``past``, after all suffixes that start with it."""
    low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(order))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = order[np.minimum(middle, len(order) - 1)]
        # -1: the suffix comes before the window; 0: it starts with the window; 1: it comes after.
        side = np.zeros(len(rows), np.int8)
        for k in range(rows.shape[1]):
            todo = np.flatnonzero((side == 0) & (k < lengths))
            ended = left[at[todo]] <= k
            value = words.values[np.minimum(at[todo] + k, len(order) - 1)]
            wanted = rows[todo, k]
            side[todo] = np.where(ended | (value < wanted), -1, value > wanted)
        before = (side < 0) | (past & (side == 0))
        low = np.where(open_ & before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    return low


def _search_texts(window: int, block):
    """What one block of the benchmark finds in each text."""

    @F.pandas_udf("n_words long, spans array<struct<start:int,end:int>>, items array<string>")
    def search(bodies: pd.Series) -> pd.DataFrame:
        names, rows, lengths, pair_window, pair_item = block.value
        first_pair = np.searchsorted(pair_window, np.arange(len(rows) + 1))
        done, n_words = 0, np.zeros(len(bodies), np.int64)
        spans: list[list] = [[] for _ in range(len(bodies))]
        items: list[set] = [set() for _ in range(len(bodies))]
        for offsets, raw in in_blocks(bodies, SHARD_BYTES):
            words = block_words(offsets, raw.lower(), SIGN_BYTES)
            n_words[done : done + len(offsets)] = np.bincount(words.text, minlength=len(offsets))
            if len(words.values) and len(rows):
                order, left = _suffix_array(words, window)
                start, end = (_search(words, order, left, rows, lengths, past) for past in (False, True))
                n = end - start
                hit = np.repeat(np.arange(len(rows)), n)
                places = order[np.arange(len(hit)) + np.repeat(start - np.cumsum(n) + n, n)]
                _collect(words, places, lengths[hit], spans, done)
                for text, w in np.unique(np.stack([words.text[places], hit]), axis=1).T:
                    items[done + text].update(pair_item[first_pair[w] : first_pair[w + 1]])
            done += len(offsets)
        named = [sorted({names[i] for i in found}) for found in items]
        return pd.DataFrame({"n_words": n_words, "spans": spans, "items": named})

    return search


def _collect(words: Words, places: np.ndarray, lengths: np.ndarray, spans: list[list], done: int) -> None:
    """Join the words that matches cover into runs and add them to their texts."""
    change = np.zeros(len(words.values) + 1, np.int64)
    np.add.at(change, places, 1)
    np.add.at(change, places + lengths, -1)
    covered = np.flatnonzero(np.cumsum(change)[:-1] > 0)
    new = np.flatnonzero((np.diff(covered, prepend=-2) > 1) | (np.diff(words.text[covered], prepend=-1) != 0))
    for first, last in zip(covered[new], covered[np.append(new[1:], len(covered)) - 1] if len(new) else []):
        spans[done + words.text[first]].append({"start": int(words.place[first]), "end": int(words.place[last]) + 1})


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``benchmark_items`` and ``benchmark_spans`` to every document.

    A document word is hit when it lies in an occurrence of ``window`` words in a row
    of an item, or of a whole item that is shorter.  Words are runs of letters and
    digits with A-Z in lower case.  ``benchmark_items`` has the ids of the items found,
    as sorted texts, and ``benchmark_spans`` the longest runs of hit words as (start, end) word numbers.

    NULL texts have no words; items without words or without an id find nothing.
    Repeated items count once, repeated documents each.  Input columns of the added
    names are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("name"), F.col(item_text).alias("body")).dropna()
    chars = items.agg(F.sum(F.length("body"))).first()[0] or 0
    n_blocks = max(1, -(-chars // block_chars))
    found = docs.drop("n_words", "n_hit", "benchmark_items", "benchmark_spans")
    passes = [free_name(docs, f"found{number}") for number in range(n_blocks)]
    for number in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("name", "body"), F.lit(n_blocks)) == number).distinct().collect()
        looked_up = spark.sparkContext.broadcast(([r["name"] for r in block], *_windows([r["body"] for r in block], window)))
        search = _search_texts(window, looked_up)
        found = found.withColumn(passes[number], search(F.coalesce(F.col(text), F.lit(""))))
        if n_blocks > 1:
            # One pass at a time, so that a task holds one block of the benchmark only.
            found = saved(found, "benchmark-found")
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit"))

    def counted(acc, x):
        new = F.greatest(x["end"] - F.greatest(acc["end"], x["start"]), F.lit(0))
        return F.struct(F.greatest(acc["end"], x["end"]).alias("end"), (acc["hit"] + new).alias("hit"))

    return (
        found.withColumn("n_words", F.col(f"{passes[0]}.n_words"))
        .withColumn("benchmark_spans", F.array_sort(F.concat(*(f"{p}.spans" for p in passes))))
        .withColumn("n_hit", F.aggregate("benchmark_spans", nothing, counted, lambda acc: acc["hit"].cast("long")))
        .withColumn("benchmark_items", F.array_sort(F.array_distinct(F.concat(*(f"{p}.items" for p in passes)))))
        .drop(*passes)
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no passage of the benchmark, with their columns unchanged."""
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(f"`{text}`").alias("text"))
    clean = find_benchmark_passages(own, benchmark).where("n_hit = 0")
    return clean.select("row.*")
