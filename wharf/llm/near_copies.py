"""Near copies: link texts whose sets of word shingles are alike, through adaptive multi-match prefixes.

All shingles stand in one order, the rarest first.  Two sets that are alike
share at least one shingle among the first ones of each, and at least ``n`` of them
if both prefixes are ``n - 1`` shingles longer.  Each text picks its own ``n``: a text
of common shingles expects many partners, and a longer prefix that asks for more
shared shingles saves it most comparisons.  A pair is compared once it shares as
many as the less demanding of its two texts asks for.

Large groups of near copies would give a pair for any two members.  So every text is
first compared with one hub, the most typical text that it shares shingles with.  This
joins most of a group, and then only pairs between different groups are left.  Among
those, the distances to a common hub already tell many pairs too far apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.llm.components import components
from wharf.llm.rolling import in_batches
from wharf.llm.shingles import compared_pairs, shingle_blocks
from wharf.llm.tables import distinct_texts, free_name, saved, splittable, text_id
from wharf.llm.text import SPACES

SHINGLE = 5
PERCENT = 75
#: Shared shingles that a text may ask for.
MATCHES = np.array([1, 2, 4, 8, 16, 32])
#: Cost of one more row in the prefix table and of comparing two texts, in rows joined.
ROW_COST, COMPARE_COST = 2.0, 50.0
#: Shingles are counted in so many cells; what is counted has this size for any input.
CELLS = 1 << 16


def _cell_counts(size: int):
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(CELLS, np.int64)
        for frame in frames:
            for _, _, hashes in shingle_blocks(frame["body"], size):
                counts += np.bincount((hashes % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        cells = np.flatnonzero(counts)
        yield pd.DataFrame({"cell": cells.astype(np.int32), "n": counts[cells]})

    return count


def _levels(texts: DataFrame, size: int) -> np.ndarray:
    """For each cell, how far its count stands out: about the logarithm of its most common shingle's count."""
    counts = np.zeros(CELLS)
    cells = texts.select("body").mapInPandas(_cell_counts(size), "cell int, n long").groupBy("cell").agg(F.sum("n"))
    for cell, n in cells.collect():
        counts[cell] = n
    usual = np.median(counts)
    return np.minimum(np.ceil(np.log2(1 + np.maximum(counts - usual - 3 * np.sqrt(usual), 0))), 31).astype(np.uint64)


def _prefix_rows(levels: np.ndarray, size: int, percent: int):
    """Prefixes of all texts, and one row for each text with ``need`` 0 that carries its number of shingles."""
    partners = np.exp2(np.arange(32)) - 1

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[dict]:
        for frame in frames:
            keys = frame["text_id"].to_numpy()
            for done, text, hashes in shingle_blocks(frame["body"], size):
                if not len(text):
                    continue
                level = levels[(hashes % np.uint64(CELLS)).astype(np.int64)]
                token = ((level << np.uint64(58)) | (hashes >> np.uint64(6))).view(np.int64)
                order = np.lexsort((token, text))
                text, token = text[order], token[order]
                new = np.append(True, (np.diff(text) != 0) | (np.diff(token) != 0))
                text, token = text[new], token[new]

                first = np.flatnonzero(np.diff(text, prepend=-1))
                n = np.diff(np.append(first, len(text)))
                # Shingles shared with an alike text of equal size, and with one that is as small as it can be.
                with_equal = -(-2 * percent * n // (100 + percent))
                must_share = -(-percent * n // 100)
                expected = np.append(0, np.cumsum(partners[token >> 58]))
                need = np.minimum(MATCHES[:, None], must_share)
                joined = expected[first + n - with_equal + np.minimum(need, with_equal)] - expected[first]
                cost = ROW_COST * need + joined + COMPARE_COST * joined / need
                best = np.argmin(cost, axis=0), np.arange(len(n))
                need = need[best]
                # A text without edits of its own has the most common shingles.
                typical = (joined[best] / (n - with_equal + need)).astype(np.float32)

                row = np.repeat(np.arange(len(n)), n)
                place = np.arange(len(text)) - first[row]
                inside = place < (n - must_share + need)[row]
                own = keys[done + text[first]]
                yield {
                    # Texts' own rows have negative numbers, which no shingle has.
                    "token": np.concatenate([token[inside], own | np.int64(-(1 << 63))]),
                    "text_id": np.concatenate([own[row[inside]], own]),
                    "n_shingles": np.concatenate([n[row[inside]], n]).astype(np.int32),
                    "need": np.concatenate([need[row[inside]], np.zeros(len(n), np.int64)]).astype(np.int32),
                    "place": np.concatenate([place[inside], np.zeros(len(n), np.int64)]).astype(np.int32),
                    "typical": np.concatenate([typical[row[inside]], typical]),
                }

    return lambda frames: in_batches(parts(frames))


def _hub_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Each text with the hub of most of its shingles.

    This only saves work later, so pairs that share little can be left to the full search.  Texts
    that are alike share at least a tenth of their shingles in the prefix.
    """
    sizes = [F.col("n_shingles"), F.col("hub_size")]
    return (
        rows.where((F.col("hub") != F.col("text_id")) & (100 * F.least(*sizes) >= percent * F.greatest(*sizes)))
        .groupBy("text_id", "hub")
        .agg(F.count("*").alias("count"), F.first("n_shingles").alias("n_shingles"))
        .where("10 * count >= n_shingles")
        .groupBy("text_id")
        .agg(F.max_by("hub", F.struct("count", "hub")).alias("b"))
        .select(F.col("text_id").alias("a"), "b")
    )


def prefixes(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The shingles by which each text can meet texts that are alike, the rarest first."""
    rows = _prefix_rows(_levels(texts, size), size, percent)
    return texts.select("text_id", "body").mapInPandas(
        rows, "token long, text_id long, n_shingles int, need int, place int, typical float"
    )


def _must_share(one: Column, other: Column, percent: int) -> Column:
    """How many shingles two texts of these sizes share at least if they are alike."""
    return F.ceil((one + other) * percent / (100 + percent))


def pairs_between_groups(rows: DataFrame, groups: DataFrame, from_hub: DataFrame, percent: int) -> DataFrame:
    """All pairs of texts of different groups that share enough of their prefixes.

    In each shingle's list the largest group is joined with the others only, so
    its own members never meet.  A shingle counts if it stands early enough in both
    texts: the closer they are in size, the more they must share, and the shorter are
    the prefixes that must meet.  So before the join, a text leaves the lists whose
    smallest text is too large for it to stand early enough.  Distances obey the triangle inequality: two texts
    are at least as far apart as their distances to the same hub differ.
    """
    known = groups.withColumnRenamed("node", "text_id").join(
        from_hub.select(F.col("a").alias("text_id"), F.col("b").alias("hub"), "distance"), "text_id", "full"
    )
    rows = saved(
        rows.select("token", "text_id", "n_shingles", "need", "place")
        .join(splittable(known), "text_id", "left")
        .withColumn("root", F.coalesce("root", "text_id")),
        "grouped-prefixes",
    )
    largest = (
        rows.groupBy("token", "root")
        .agg(F.count("*").alias("count"), F.min("n_shingles").alias("smallest"))
        .groupBy("token")
        .agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("n_groups"), F.min("smallest").alias("smallest"))
        .where("n_groups > 1")
        .select("token", "main", "smallest")
    )
    partner = F.greatest(F.col("smallest"), F.ceil(F.col("n_shingles") * percent / 100))
    early = F.col("place") < F.col("n_shingles") - _must_share(F.col("n_shingles"), partner, percent) + F.col("need")
    mixed = saved(rows.join(splittable(largest), "token").where(early), "mixed-prefixes")
    a, b = mixed.where("root <> main").alias("a"), mixed.alias("b")
    once = (F.col("b.root") == F.col("b.main")) | (F.col("a.text_id") < F.col("b.text_id"))
    sizes = [F.col(f"{side}.n_shingles") for side in "ab"]
    must_share, need = _must_share(*sizes, percent), F.least("a.need", "b.need")
    met = [F.col(f"{side}.place") < F.col(f"{side}.n_shingles") - must_share + need for side in "ab"]
    # At best, all shingles after this one are shared too, and all before it in the text where fewer are.
    possible = F.least("a.place", "b.place") + F.least(*(F.col(f"{side}.n_shingles") - F.col(f"{side}.place") for side in "ab"))
    apart = F.when(F.col("a.hub") == F.col("b.hub"), F.abs(F.col("a.distance") - F.col("b.distance")))
    # The margin covers rounding.
    near = F.coalesce(apart, F.lit(0.0)) <= 1 - percent / 100 + 1e-9
    pairs = (
        a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.root") != F.col("b.root")) & once & near & met[0] & met[1] & (possible >= must_share))
        .groupBy(F.least("a.text_id", "b.text_id").alias("a"), F.greatest("a.text_id", "b.text_id").alias("b"))
        .agg(F.count("*").alias("shared"), F.min(need).alias("need"))
        .where("shared >= need")
        .select("a", "b")
    )
    return _sharing_enough(pairs, rows, percent)


def _sharing_enough(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose whole prefixes share so little that all shingles after them would not make up for it."""
    after = F.first(F.ceil(F.col("n_shingles") * percent / 100) - F.col("need")).alias("after")
    own = rows.groupBy("text_id").agg(F.collect_list("token").alias("tokens"), F.first("n_shingles").alias("n"), after)
    for side in "ab":
        pairs = pairs.join(splittable(own.select([F.col(c).alias(side if c == "text_id" else f"{c}_{side}") for c in own.columns])), side)
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return pairs.where(shared + F.greatest("after_a", "after_b") >= _must_share(F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def _grouped(texts: DataFrame, percent: int, shingle: int) -> DataFrame:
    """For each text with words: ``text_id``, ``first_id``, ``root`` (of its group), ``n_shingles`` and ``component_id``."""
    by_token = Window.partitionBy("token").orderBy(F.desc("typical"), "text_id")
    so_far = by_token.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = saved(
        prefixes(texts, shingle, percent)
        .withColumn("hub", F.first("text_id").over(so_far))
        .withColumn("hub_size", F.first("n_shingles").over(so_far))
        .withColumn("next", F.lead("text_id").over(by_token))
        .where("need = 0 or hub <> text_id or next is not null")
        .drop("next", "typical"),
        "prefixes",
    )
    shared = rows.where("need > 0")
    from_hub = compared_pairs(_hub_pairs(shared, percent), texts, shingle, percent)
    groups = components(from_hub.where("alike").select("a", "b"))
    rest = compared_pairs(pairs_between_groups(shared, groups, from_hub, percent), texts, shingle, percent)
    groups = components(groups.toDF("a", "b").unionByName(rest.where("alike").select("a", "b")))

    members = (
        rows.where("need = 0")
        .select("text_id", "n_shingles")
        .join(texts.select("text_id", "first_id"), "text_id")
        .join(groups.withColumnRenamed("node", "text_id"), "text_id", "left")
        .withColumn("root", F.coalesce("root", "text_id"))
    )
    members = saved(members, "near-members")
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return members.join(splittable(smallest), "root").select("text_id", "first_id", "root", "n_shingles", "component_id")


def link_near_copies(
    docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id that a document reaches over links.

    Two documents are linked when their sets of ``shingle`` words in a row, A-Z in
    lower case, have at least ``percent`` of their union in common.  A text of fewer
    words is one shingle.  NULL and blank texts have none and are linked with
    nothing, so they keep their own id.  Repeated rows are copies of each other.
    Input columns of the added names are replaced.
    """
    found = _grouped(distinct_texts(docs, doc_id, text), percent, shingle).drop("first_id", "root")
    added = ["n_shingles", "component_id"]
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    key = free_name(docs, "text_id")
    return (
        docs.select(*own, text_id(F.col(text)).alias(key))
        .join(splittable(found.withColumnRenamed("text_id", key)), key, "left")
        .drop(key)
        .withColumn("n_shingles", F.coalesce("n_shingles", F.lit(0)).cast("long"))
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(doc_id)))
    )


def without_near_copies(
    docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with its columns unchanged.

    Documents without words all stay, except repeated rows.  If several texts of a
    group have its smallest id, or none has an id, the smallest text hash decides.
    """
    texts = distinct_texts(docs, doc_id, text, keep_row=True)
    order = F.struct(F.col("first_id").isNull(), "first_id", "text_id")
    found = _grouped(texts, percent, shingle)
    first = found.groupBy("root").agg(F.min_by("text_id", order).alias("text_id")).select("text_id")
    # Texts stay in the buckets they were written to.
    kept = texts.join(first, "text_id", "left_semi")
    rows = kept.select(*(F.col("body").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
    blank = F.coalesce(F.length(F.btrim(F.col(text), F.lit(SPACES))), F.lit(0)) == 0
    return rows.unionByName(docs.where(blank).distinct())
