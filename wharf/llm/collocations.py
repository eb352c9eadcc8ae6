"""Phrase collocations by Toivonen's method: a sample proposes frequent phrases, full passes count them exactly.

A phrase is frequent only if both phrases that lack its first or its last word are.  The
phrases that are frequent in a sample, and those that just fail this test by being rare
themselves (the negative border), are counted in one pass over all texts.  If a phrase of the
border turns out to be frequent, the sample missed it, and phrases around it come into
question: a further pass counts just those.  Passes end when no border phrase fails.  The
sample decides how many passes there are, never the result.

Tasks know the proposed phrases by a filter of fixed size.  It may let more phrases through than
were proposed, which costs counting but changes no count, and it never keeps one out.  Phrases are
counted by 64-bit keys; only the frequent ones are read as text, in a last pass that begins with the sample.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.llm.rolling import BYTE_VALUES, Spans, in_batches, in_blocks, mixed
from wharf.llm.tables import saved, splittable

MIN_COUNT = 10
MAX_WORDS = 3
TOP = 2000
#: A phrase that a longer one contains is dropped if the longer one makes up this share of it.
ABSORBED_PERCENT = 50
#: One text in so many is in the sample, and a phrase that occurs there this often is proposed.
SAMPLE_EVERY, SAMPLE_MIN = 8, 2
#: Bits of the filter, and the parts in which it is put together.
FILTER_BITS, FILTER_PARTS = 1 << 26, 64
#: Text that is counted at a time.
BLOCK_BYTES = 1 << 18
#: Keys that a task gathers from its blocks before it counts them, and places for keys that it has named.
HELD_KEYS, NAMED_KEYS = 1 << 19, 1 << 21

UNKNOWN_LANG = "und"
PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
BLANKS = np.isin(np.arange(256), list(b" \t"))
#: A-Z in lower case, tabs as spaces.
PLAIN_BYTES = bytes(range(256)).lower().replace(b"\t", b" ")
COUNTS = "lang_code int, words int, key long, n long"
NAMES = "lang string, key long, phrase string"


@dataclass(frozen=True)
class Filter:
    """The proposed phrases as bits, by their keys."""

    bits: np.ndarray

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys % np.uint64(FILTER_BITS)
        return (self.bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _phrases(raw: bytes, lang: str, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each number of words: first word, key, start and end of all phrases in a block."""
    data = np.frombuffer(raw, np.uint8)
    ends = PIECE_ENDS[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], ends | BLANKS[data], [True]]).view(np.int8)))
    start, end = edges[::2], edges[1::2]
    piece = np.cumsum(ends)[start] if len(start) else start
    values = Spans(BYTE_VALUES[data]).at(start, end - start) + (end - start).astype(np.uint64)
    spans = Spans(values)
    for n in range(1, max_words + 1):
        first = np.flatnonzero(piece[: len(piece) - n + 1] == piece[n - 1 :]) if len(piece) >= n else np.zeros(0, np.int64)
        yield n, first, mixed(spans.at(first, n) + np.uint64(crc32(f"{n}:{lang}".encode()))), start[first], end[first + n - 1]


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined to blocks, with single spaces and A-Z in lower case."""
    for frame in frames:
        for lang, texts in frame.groupby("lang", sort=False)["body"]:
            for _, block in in_blocks(texts, BLOCK_BYTES):
                block = block.translate(PLAIN_BYTES)
                while b"  " in block:
                    block = block.replace(b"  ", b" ")
                yield lang, block


def _admitted(filter_: Filter, shorter: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether both phrases of one word less are proposed; ``shorter`` has their keys by their first word."""
    known = filter_.has(shorter)
    return known[first] & known[first + 1]


def _counter(max_words: int, allowed=None, counted=None):
    """Count the phrases of each language; without ``allowed`` all of them.

    ``allowed`` holds the proposed phrases and ``counted`` those of the pass before, whose phrases are left out.
    """

    def counts(held: dict[tuple[str, int], list[np.ndarray]]) -> Iterator[dict]:
        for (lang, n), keys in held.items():
            different, count = np.unique(np.concatenate(keys), return_counts=True)
            yield {
                "lang_code": np.full(len(count), crc32(lang.encode()) >> 1, np.int32),
                "words": np.full(len(count), n, np.int32),
                "key": different.view(np.int64),
                "n": count,
            }

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[dict]:
        held, size = defaultdict(list), 0
        for lang, raw in _blocks(frames):
            shorter = np.zeros(0, np.uint64)
            for n, first, key, _, _ in _phrases(raw, lang, max_words):
                by_word = np.zeros(len(first) if n == 1 else len(shorter), np.uint64)
                by_word[first] = key
                if n > 1 and allowed is not None:
                    wanted = _admitted(allowed.value, shorter, first)
                    if counted is not None:
                        wanted &= ~_admitted(counted.value, shorter, first)
                    key = key[wanted]
                elif counted is not None:
                    key = key[:0]
                shorter = by_word
                if len(key):
                    held[lang, n].append(key)
                    size += len(key)
            if size >= HELD_KEYS:
                yield from counts(held)
                held, size = defaultdict(list), 0
        yield from counts(held)

    return lambda frames: in_batches(parts(frames))


def _namer(max_words: int, wanted):
    """The text of the phrases in a filter.

    A task remembers one key at each of ``NAMED_KEYS`` places and names a phrase again only if another took its place.
    """

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[dict]:
        named = np.zeros(NAMED_KEYS, np.uint64)
        named[0] = 1  # Key 0 belongs here and has not been named yet.
        for lang, raw in _blocks(frames):
            for _, _, key, start, end in _phrases(raw, lang, max_words):
                asked = np.flatnonzero(named[key % np.uint64(NAMED_KEYS)] != key)
                asked = asked[wanted.value.has(key[asked])]
                different, at = np.unique(key[asked], return_index=True)
                named[different % np.uint64(NAMED_KEYS)] = different
                spans = zip(start[asked][at].tolist(), end[asked][at].tolist())
                yield {
                    "lang": np.full(len(at), lang, object),
                    "key": different.view(np.int64),
                    "phrase": np.array([str(raw[s:e], "utf-8") for s, e in spans], object),
                }

    return lambda frames: in_batches(parts(frames))


def _counts(texts: DataFrame, *counter) -> DataFrame:
    found = texts.mapInPandas(_counter(*counter), COUNTS)
    return found.groupBy("key", "words", "lang_code").agg(F.sum("n").alias("n"))


def _filter(proposed: DataFrame, before: Filter | None = None) -> Filter:
    """Add phrases to a filter.  What comes to the driver has the filter's size, whatever the number of phrases."""
    size = FILTER_BITS // FILTER_PARTS

    def packed(keys: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(size, bool)
        bits[keys["place"].to_numpy() % size] = True
        return pd.DataFrame({"part": [keys["place"][0] // size], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    place = F.pmod(F.col("key"), F.lit(FILTER_BITS)).cast("int").alias("place")
    parts = proposed.select(place).distinct().groupBy(F.floor(F.col("place") / size)).applyInPandas(packed, "part int, bits binary")
    bits = np.zeros(FILTER_BITS // 8, np.uint8) if before is None else before.bits.copy()
    for part, packed_bits in parts.collect():
        bits[part * size // 8 : (part + 1) * size // 8] |= np.frombuffer(packed_bits, np.uint8)
    return Filter(bits)


def _named(texts: DataFrame, phrases: DataFrame, max_words: int) -> DataFrame:
    """Add ``lang`` and ``phrase`` to counted phrases; both are NULL if no text has the phrase."""
    wanted = texts.sparkSession.sparkContext.broadcast(_filter(phrases))
    names = texts.mapInPandas(_namer(max_words, wanted), NAMES).groupBy("key").agg(F.first("lang").alias("lang"), F.first("phrase").alias("phrase"))
    return saved(phrases.join(names, "key", "left"), "phrases-named")


def frequent_phrases(
    texts: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """``lang, words, phrase, n`` for phrases that occur ``min_count`` times or more, and ``lang, n`` for all words.

    ``texts`` has ``lang`` and ``body``, neither NULL.
    """
    context = texts.sparkSession.sparkContext
    in_sample = F.pmod(F.xxhash64("body"), F.lit(SAMPLE_EVERY)) == 0
    # Phrases of the full length are part of no longer one, so they need no proposal.
    proposed = _filter(_counts(texts.where(in_sample), max_words - 1).where(F.col("n") >= SAMPLE_MIN))
    counted, frequent, totals = None, None, None
    while True:
        allowed = context.broadcast(proposed)
        counts = _counts(texts, max_words, allowed, counted)
        if totals is None:
            # The first pass counts every word; rare ones are kept for the totals.
            results = saved(counts.where((F.col("words") == 1) | (F.col("n") >= min_count)), "phrases")
            totals = results.where("words = 1").groupBy("lang_code").agg(F.sum("n").alias("n"))
            frequent = results.where(F.col("n") >= min_count)
            new = frequent
        else:
            new = saved(counts.where(F.col("n") >= min_count), "phrases")
            frequent = frequent.unionByName(new)
        # Border phrases that are frequent after all; phrases that hold them have not been counted.
        found = _filter(new.where(F.col("words") < max_words), proposed)
        if (found.bits == proposed.bits).all():
            break
        proposed, counted = found, allowed
    # The sample names most phrases, each in few tasks; the other texts name only those that it lacks.
    tried = _named(texts.where(in_sample), frequent, max_words)
    lacking = tried.where("phrase is null").drop("lang", "phrase")
    phrases = tried.where("phrase is not null").unionByName(_named(texts.where(~in_sample), lacking, max_words))
    langs = texts.select("lang").distinct().withColumn("lang_code", F.shiftright(F.crc32("lang"), 1).cast("int"))
    return phrases.drop("key", "lang_code"), langs.join(totals, "lang_code").select("lang", "n")


def _part(first: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice("w", first, length), " ")


def _scored(phrases: DataFrame, min_count: int) -> DataFrame:
    """Candidates with their weakest cut: ``a``, ``l``, ``r`` and ``score``."""
    candidates = phrases.where((F.col("words") > 1) & (F.col("n") >= min_count)).withColumn("w", F.split("phrase", " "))
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "w", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        known = phrases.where(F.col("n") >= min_count).select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
        cuts = cuts.join(splittable(known), ["lang", side])
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alr"}
    cuts = cuts.withColumns({"top": F.lit(1_000_000).cast("decimal(7,0)") * (exact["a"] * exact["a"]), "bottom": exact["l"] * exact["r"]})
    weakest = F.min(F.struct(F.expr("top div bottom").alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _absorbed(phrases: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """For phrases inside longer candidates, how often the most frequent one of those occurs."""
    longer = phrases.where((F.col("words") > 2) & (F.col("n") >= min_count)).withColumn("w", F.split("phrase", " "))
    inside = [
        F.when(F.col("words") >= start + length - 1, _part(start, length))
        for length in range(2, max_words)
        for start in range(1, max_words - length + 2)
    ]
    parts = longer.select("lang", "phrase", "n", F.explode(F.array(*inside) if inside else F.array().cast("array<string>")).alias("part")).where("part is not null and part <> phrase")
    return parts.groupBy("lang", F.col("part").alias("phrase")).agg(F.max("n").alias("longer"))


def find_collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most often for how common they are.

    Texts are split into pieces at ``. , ; : ! ?`` and line ends, and pieces at blanks into words, A-Z
    in lower case.  A phrase of 2 to ``max_words`` words that occurs ``a`` times scores 1,000,000
    times ``a * a / (l * r)``, where ``l`` and ``r`` count the two parts of its weakest cut.  A
    phrase that mostly occurs inside one longer phrase is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` counts all words of the language.  Texts
    without a language are taken together as ``und``.  NULL and blank texts have no words; repeated rows count
    each time.  Columns of other names are ignored.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit(UNKNOWN_LANG)).alias("lang"), F.col(f"`{text}`").alias("body")).where(F.length("body") > 0)
    phrases, totals = frequent_phrases(texts, min_count, max_words)
    scored = (
        _scored(phrases, min_count)
        .join(_absorbed(phrases, min_count, max_words), ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED_PERCENT * F.col("a")))
    )
    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # The best of each share first, so that no task sorts all phrases of a language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    ranked = scored.withColumn("place", F.row_number().over(share)).where(F.col("place") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
