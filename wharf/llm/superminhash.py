"""Near copies by SuperMinHash: signatures, bands, confirmation on full sets and groups.

Every shingle draws one permutation of the signature's slots and puts a rank of its own
into each: its first slot gets a rank from 0 to 1, the second one from 1 to 2, and so on.
A slot keeps the least rank.  The slots of a shingle are never the same twice, so
signatures estimate similarity with less variance than independent hash functions,
and a text is done once all its slots hold ranks that no later draw can beat, for long
texts after the first draw.

Texts that agree in all slots of a band meet in a bucket.  With 32 bands of 6 slots, two texts
that share 85% of their shingles miss each other once in four million pairs.

Texts of a bucket are compared with one hub first, which joins most of a group of near copies.  Only
where a bucket still holds several groups are their texts compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.components import components
from wharf.llm.near_copies import pairs_between_groups, prefixes
from wharf.llm.rolling import in_batches, mixed
from wharf.llm.shingles import compared_pairs, shingle_blocks
from wharf.llm.tables import distinct_texts, saved, splittable, text_id

SHINGLE = 3
PERCENT = 85
BANDS, BAND_SLOTS = 32, 6
#: Shingles that draw at the same time, so that their permutations fit in memory.
AT_ONCE = 1 << 17
RANK_BITS = np.uint64(40)


def signatures(text: np.ndarray, shingles: np.ndarray, n_texts: int, slots: int) -> np.ndarray:
    """The least rank of each slot for each text; ``shingles`` are hashes in the order of their texts.

    A rank is the number of the draw followed by 40 random bits.
    """
    least = np.full((n_texts, slots), np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(text), AT_ONCE):
        _draw(text[first : first + AT_ONCE], shingles[first : first + AT_ONCE], least)
    return least


def _draw(text: np.ndarray, shingles: np.ndarray, least: np.ndarray) -> None:
    slots = least.shape[1]
    # What stands at each place of each shingle's permutation; places before the draw are used up.
    order = np.tile(np.arange(slots, dtype=np.min_scalar_type(slots)), (len(shingles), 1))
    for draw in range(slots):
        if not len(shingles):
            return
        random = mixed(shingles + np.uint64((draw + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        rows = np.arange(len(shingles))
        place = draw + ((random >> RANK_BITS) % np.uint64(slots - draw)).astype(np.int64)
        slot = order[rows, place]
        order[rows, place] = order[:, draw]
        rank = (np.uint64(draw) << RANK_BITS) | (random & np.uint64((1 << 40) - 1))
        np.minimum.at(least, (text, slot), rank)
        # Later draws rank higher, so a text is done when all its slots have a rank.
        own, number = np.unique(text, return_inverse=True)
        open_ = (least[own] >> RANK_BITS > np.uint64(draw)).any(axis=1)[number]
        if not open_.all():
            text, shingles, order = text[open_], shingles[open_], order[open_]


def _buckets(size: int, bands: int, band_slots: int):
    """One row for each text and band, and one row of band -1 that has the number of different shingles."""

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[dict]:
        for frame in frames:
            keys = frame["text_id"].to_numpy()
            for done, text, hashes in shingle_blocks(frame["body"], size):
                if not len(text):
                    continue
                order = np.lexsort((hashes, text))
                text, hashes = text[order], hashes[order]
                new = np.append(True, (np.diff(text) != 0) | (np.diff(hashes) != 0))
                text, hashes = text[new], hashes[new]
                own, number, n = np.unique(text, return_inverse=True, return_counts=True)
                found = signatures(number, hashes, len(own), bands * band_slots).reshape(len(own), bands, band_slots)
                bucket = np.tile(np.arange(bands, dtype=np.uint64), (len(own), 1))
                for k in range(band_slots):
                    bucket = mixed(bucket * np.uint64(0x9E3779B97F4A7C15) + found[:, :, k])
                ids = keys[done + own]
                yield {
                    "band": np.concatenate([np.tile(np.arange(bands), len(own)), np.full(len(own), -1)]).astype(np.int32),
                    "bucket": np.concatenate([bucket.ravel().view(np.int64), ids]),
                    "text_id": np.concatenate([np.repeat(ids, bands), ids]),
                    "n_shingles": np.concatenate([np.repeat(n, bands), n]).astype(np.int32),
                }

    return lambda frames: in_batches(parts(frames))


def _large_enough(one: str, other: str, percent: int):
    return 100 * F.least(one, other) >= percent * F.greatest(one, other)


def _with_hubs(rows: DataFrame, percent: int) -> DataFrame:
    """Each text with the hubs of its buckets, instead of with all their texts.

    The hub of a bucket is the text that meets most others over all buckets.  Near copies of one text
    are closer to it than to each other, so it joins most of its group.
    """
    meets = rows.groupBy("text_id").agg(F.sum("count").alias("meets"))
    known = rows.join(splittable(meets), "text_id")
    hubs = known.groupBy("bucket").agg(F.max_by(F.struct("text_id", "n_shingles"), F.struct("meets", "text_id")).alias("hub"))
    return (
        rows.join(splittable(hubs), "bucket")
        .where((F.col("text_id") != F.col("hub.text_id")) & _large_enough("n_shingles", "hub.n_shingles", percent))
        .select(F.col("text_id").alias("a"), F.col("hub.text_id").alias("b"))
        .distinct()
    )


def _undecided(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts of buckets whose texts are not all in one group yet."""
    placed = rows.join(splittable(groups.withColumnRenamed("node", "text_id")), "text_id", "left").withColumn(
        "root", F.coalesce("root", "text_id")
    )
    mixed_ = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return saved(placed.join(splittable(mixed_.select("bucket")), "bucket").select("text_id").distinct(), "undecided")


def group_near_copies(
    docs: DataFrame,
    percent: int = PERCENT,
    shingle: int = SHINGLE,
    bands: int = BANDS,
    band_slots: int = BAND_SLOTS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every document.

    Two documents are linked when their sets of ``shingle`` words in a row, A-Z in lower
    case, have at least ``percent`` of their union in common; every link is confirmed on the
    full sets.  ``component_id`` is the smallest id that a document reaches over links, and
    ``kept`` says whether it is the document's own.  A text of fewer words is one shingle.

    NULL and blank texts have no shingles, are linked with nothing and kept.  Repeated rows are
    copies of each other, and each row of the smallest id is kept.  Input columns of the added
    names are replaced.  Lower ``percent`` needs more bands to miss as few pairs.
    """
    texts = distinct_texts(docs.select(doc_id, text), doc_id, text)
    rows = saved(
        texts.select("text_id", "body").mapInPandas(
            _buckets(shingle, bands, band_slots), "band int, bucket long, text_id long, n_shingles int"
        ),
        "buckets",
    )
    banded = rows.where("band >= 0")
    shared = banded.groupBy("bucket").count().where("count > 1")
    banded = saved(banded.join(splittable(shared), "bucket"), "buckets-shared")
    with_hub = compared_pairs(_with_hubs(banded, percent), texts, shingle, percent)
    groups = components(with_hub.where("alike").select("a", "b"))
    # Buckets also bring together many texts that are somewhat alike.  Pairs of them are told apart by their rarest
    # shingles before they are compared.
    left = saved(texts.select("text_id", "body").join(_undecided(banded, groups), "text_id", "left_semi"), "texts-left")
    nearest = with_hub.groupBy("a").agg(F.min_by("b", F.struct("distance", "b")).alias("b"), F.min("distance").alias("distance"))
    rarest = saved(prefixes(left, shingle, percent).where("need > 0"), "prefixes-left")
    apart = pairs_between_groups(rarest, groups, nearest, percent)
    rest = compared_pairs(apart, left, shingle, percent)
    groups = components(groups.toDF("a", "b").unionByName(rest.where("alike").select("a", "b")))

    members = saved(
        rows.where("band < 0")
        .select("text_id", "n_shingles")
        .join(texts.select("text_id", "first_id"), "text_id")
        .join(groups.withColumnRenamed("node", "text_id"), "text_id", "left")
        .withColumn("root", F.coalesce("root", "text_id")),
        "members",
    )
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component"))
    found = members.join(splittable(smallest), "root").select("text_id", F.struct("n_shingles", "component").alias("found"))
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    joined = docs.select(own.alias("row"), text_id(F.col(text)).alias("text_id")).join(splittable(found), "text_id", "left")
    id_ = F.col("row")[doc_id]
    added = ["n_shingles", "component_id", "kept"]
    component = F.when(F.col("found").isNull(), id_).otherwise(F.col("found.component"))
    return joined.select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in added],
        F.coalesce("found.n_shingles", F.lit(0)).cast("long").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(id_).alias("kept"),
    )
