"""Mix sources to target weights, in shards of fixed-length token blocks.

The words of each source are packed into blocks of equal length.  Every output
shard draws how many blocks it takes from each source; the draws of a source
number its slots, a pseudorandom permutation maps slot numbers to block
numbers, and blocks join the mix by that number.  A source that must repeat
starts a new permutation once all of its blocks are used.

The same documents and seed always give the same mix: packing follows a hash of
each row, and draws and permutations follow the seed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.llm.tables import saved
from wharf.llm.text import words

SLOTS = "source_key string, shard int, slot long, block long"
#: Slots made at once, so that memory does not grow with a source.
CHUNK = 100_000


@dataclass(frozen=True)
class MixRules:
    """``weights`` repeat over the sources in order of their names, the missing name last."""

    weights: tuple[int, ...] = (5, 2, 1)
    share: float = 1.5
    max_repeats: int = 2
    block_words: int = 128
    shard_blocks: int = 8192
    docs_per_run: int = 10_000
    seed: int = 1


def _packed(docs: DataFrame, rules: MixRules, text: str, source: str, with_text: bool) -> DataFrame:
    """Every row with its word count and its place among the words of its run.

    A run is a part of one source that one task can number alone, so a source
    with a third of all rows is spread over many tasks.
    """
    runs = max(1, -(-docs.count() // rules.docs_per_run))
    row_hash = F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns))
    tokens = words(F.col(text))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    order = Window.partitionBy("source_key", "run").orderBy("row_hash")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return (
        docs.select(
            *([F.col(text).alias("body")] if with_text else [F.struct(*others).alias("row") if others else F.lit(None).alias("row")]),
            # A prefix keeps the missing source apart from one with an empty name.
            F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("source_key"),
            F.pmod(row_hash, F.lit(runs)).alias("run"),
            row_hash.alias("row_hash"),
            F.size(tokens).cast("long").alias("size"),
        )
        .withColumn("at", F.row_number().over(order))
        .withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
    )


def source_targets(packed: DataFrame, rules: MixRules) -> DataFrame:
    """Words, blocks and target of each source: one row for each source.

    Sources share ``share`` times all words by weight.  A target stops at
    ``max_repeats`` times its source, and the others share the excess: their
    common level is the highest that any set of stopped sources asks for.
    """
    runs = packed.groupBy("source_key", "run").agg(F.sum("size").alias("words"))
    sources = runs.groupBy("source_key").agg(
        F.sum("words").alias("source_size"),
        F.sum(F.ceil(F.col("words") / rules.block_words)).alias("n_blocks"),
    )
    by_name = Window.orderBy((F.col("source_key") == "").asc(), "source_key")
    weight = F.get(F.array(*map(F.lit, rules.weights)), ((F.row_number().over(by_name) - 1) % len(rules.weights)).cast("int"))
    full = F.col("source_size") * rules.max_repeats
    everything = Window.partitionBy()
    stopped = Window.orderBy(full / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.sum("source_size").over(everything) * rules.share - F.coalesce(F.sum(full).over(stopped), F.lit(0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(stopped), F.lit(0)))
    return (
        sources.withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("target", F.least(full.cast("double"), F.max("level").over(everything) * F.col("weight")))
        .drop("level")
    )


def permuted(slots: np.ndarray, n: int, key: str) -> np.ndarray:
    """Map numbers below ``n`` one-to-one to numbers below ``n``, in an order that ``key`` decides.

    Four mixing rounds over the two halves of the number's bits are always
    reversible; results of ``n`` and above are mapped again until they fit.
    """
    half = max(1, (int(n - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.frombuffer(hashlib.sha256(key.encode()).digest(), dtype=np.uint64)
    out, todo = slots.astype(np.uint64), np.arange(len(slots))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed >> np.uint64(40)) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _drawn_slots(rules: MixRules):
    """For each source, draw its blocks over the shards and name the block of every slot."""

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for s in frame.itertuples(index=False):
                rng = np.random.default_rng([rules.seed, *s.source_key.encode()])
                counts = rng.multinomial(s.n_slots, np.full(s.n_shards, 1 / s.n_shards))
                ends = np.cumsum(counts)
                for start in range(s.first_slot, s.last_slot, CHUNK):
                    slots = np.arange(start, min(start + CHUNK, s.last_slot))
                    block = np.empty_like(slots)
                    for turn in np.unique(slots // s.n_blocks):
                        now = slots // s.n_blocks == turn
                        key = f"{rules.seed}:{turn}:{s.source_key}"
                        block[now] = permuted(slots[now] % s.n_blocks, s.n_blocks, key)
                    shard = np.searchsorted(ends, slots, side="right")
                    yield pd.DataFrame({"source_key": s.source_key, "shard": shard, "slot": slots, "block": block})

    return draw


def _slots(sources: DataFrame, rules: MixRules) -> DataFrame:
    """One row for each block that the mix takes: ``source_key``, ``shard``, ``slot``, ``block``.

    Counts per shard are multinomial with each source's total fixed, so that
    sources meet their targets also when the mix is small.

    Spark takes the rows for as few as the sources, but they grow with all words.
    Joins therefore ask for a merge: a broadcast would fill the driver's memory.
    """
    n_slots = F.round(F.col("target") / F.col("source_size") * F.col("n_blocks")).cast("long")
    span = 100 * CHUNK
    return (
        sources.where("source_size > 0")
        .withColumn("n_slots", n_slots)
        .withColumn("n_shards", F.ceil(F.sum("n_slots").over(Window.partitionBy()) / rules.shard_blocks))
        .where("n_slots > 0")
        # Parts of a large source are drawn by different tasks.
        .withColumn("first_slot", F.explode(F.sequence(F.lit(0), F.col("n_slots") - 1, F.lit(span))))
        .withColumn("last_slot", F.least("n_slots", F.col("first_slot") + span))
        .repartition("source_key", "first_slot")
        .mapInPandas(_drawn_slots(rules), SLOTS)
    )


def _numbered(packed: DataFrame, runs: DataFrame, rules: MixRules) -> DataFrame:
    """Add ``first_block``, the number of the run's first block, and ``own``, the run's blocks that hold the row's words."""
    earlier = Window.partitionBy("source_key").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    blocks = runs.groupBy("source_key", "run").agg(F.ceil(F.sum("size") / rules.block_words).alias("blocks"))
    first = blocks.select("source_key", "run", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)).alias("first_block"))
    last = F.floor((F.col("offset") + F.col("size") - 1) / rules.block_words)
    own = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("offset") / rules.block_words), last))
    return packed.join(first, ["source_key", "run"]).withColumn("own", own)


def _bounds(own: Column, rules: MixRules) -> tuple[Column, Column]:
    """Where the row's words in one of the run's blocks start and end, counted in the row."""
    start = F.greatest(own * rules.block_words, F.col("offset")) - F.col("offset")
    return start, F.least((own + 1) * rules.block_words, F.col("offset") + F.col("size")) - F.col("offset")


def words_taken(
    docs: DataFrame, rules: MixRules = MixRules(), text: str = "text", source: str = "source"
) -> DataFrame:
    """How many words the mix takes from every document, repeats counted.

    Returns the input columns except the text, then ``size`` (words), ``source_size``,
    ``target`` (both of its source) and ``taken``; input columns of these names
    are replaced.  NULL and blank texts have size 0 and give nothing.  Documents
    without a source form a source of their own.  Repeated rows count each.
    """
    packed = saved(_packed(docs, rules, text, source, with_text=False), "mix-packed")
    sources = saved(source_targets(packed, rules), "mix-sources")
    uses = _slots(sources, rules).groupBy("source_key", "block").agg(F.count("*").alias("uses"))
    taken = F.sum(F.coalesce(F.col("n_words") * F.col("uses"), F.lit(0))).cast("long").alias("taken")
    added = ["size", "source_size", "target", "taken"]
    start, end = _bounds(F.col("own"), rules)
    return (
        _numbered(packed, packed, rules)
        .withColumn("own", F.explode_outer("own"))
        .withColumn("block", F.col("first_block") + F.col("own"))
        .withColumn("n_words", end - start)
        .join(uses.hint("merge"), ["source_key", "block"], "left")
        .groupBy("source_key", "run", "at")
        .agg(F.first("row").alias("row"), F.first("size").alias("size"), taken)
        .join(sources.select("source_key", "source_size", "target"), "source_key")
        .select(*(F.col("row")[c].alias(c) for c in docs.columns if c != text and c not in added), *added)
    )


def mix_sources(
    docs: DataFrame, rules: MixRules = MixRules(), text: str = "text", source: str = "source"
) -> DataFrame:
    """The mixed blocks: ``shard``, ``slot``, the source, ``block`` and the block's words as ``text``.

    A source's slots are unique, and a block that is taken twice appears in two
    slots.  NULL and blank texts add nothing; an empty input gives an empty mix.
    """
    sizes = saved(_packed(docs, rules, text, source, with_text=False).drop("row"), "mix-packed")
    sources = saved(source_targets(sizes, rules), "mix-sources")

    def piece(own: Column) -> Column:
        start, end = _bounds(own, rules)
        part = F.slice("tokens", (start + 1).cast("int"), (end - start).cast("int"))
        return F.struct(own.alias("own"), F.array_join(part, " ").alias("words"))

    # Rows of a run are together already, so packing its blocks moves no text.
    blocks = (
        _numbered(_packed(docs, rules, text, source, with_text=True), sizes, rules)
        .where("size > 0")
        .withColumn("tokens", words(F.col("body")))
        .select("source_key", "run", "first_block", "at", F.explode(F.transform("own", piece)).alias("piece"))
        .groupBy("source_key", "run", F.col("piece.own").alias("own"))
        .agg(
            (F.first("first_block") + F.first("piece.own")).alias("block"),
            F.array_sort(F.collect_list(F.struct("at", F.col("piece.words").alias("words")))).alias("parts"),
        )
        .select("source_key", "block", F.array_join(F.transform("parts", lambda p: p["words"]), " ").alias("body"))
    )
    return (
        blocks.join(_slots(sources, rules).hint("merge"), ["source_key", "block"])
        .select(
            "shard",
            "slot",
            F.when(F.col("source_key") != "", F.substring("source_key", 2, 1 << 30)).alias(source),
            "block",
            F.col("body").alias(text),
        )
    )
