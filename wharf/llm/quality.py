"""Quality rules: reject texts that repeat themselves or do not look like their language.

A text fails the plain rules when it is very short or repeats its own five-word
windows.  Texts that pass are compared with their language: the shares of their
character classes and of common function words against reference shares, as
Jensen-Shannon distances.  Short texts have unstable shares, so each comparison
only counts from a minimum length on.

Everything is a column expression over one row, so judging needs one pass over
the documents and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.text import SPACES, chars_of, jensen_shannon, let, shares, total, words

#: Frequent function words by language code, the most frequent first.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "ist", "ein", "nicht"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "was", "on", "with", "by"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "que", "est", "dans", "pour"],
}
#: Typical shares of those words in running text, by rank; the last entry is for all other words.
WORD_SHARES = [0.05, 0.026, 0.021, 0.015, 0.012, 0.011, 0.01, 0.008, 0.007, 0.006, 0.006, 0.005, 0.005, 0.818]
#: Typical shares of upper case, digits, symbols, spaces, other ASCII signs, beyond ASCII, lower case.
CHAR_SHARES = {
    "de": [0.03, 0.003, 0.001, 0.155, 0.025, 0.035, 0.751],
    "en": [0.03, 0.003, 0.001, 0.165, 0.025, 0.001, 0.775],
    "es": [0.03, 0.003, 0.001, 0.16, 0.025, 0.06, 0.721],
    "fr": [0.03, 0.003, 0.001, 0.16, 0.025, 0.07, 0.711],
}
SYMBOLS = "#*$%&|<>"
WINDOW = 5
ADDED = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "char_distance", "word_distance", "base_failed", "kept",
]


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; distances run from 0 (same shares) to 1 (nothing in common)."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.32
    max_word_distance: float = 0.26
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 100
    char_shares: dict[str, list[float]] = field(default_factory=lambda: CHAR_SHARES)
    word_shares: dict[str, list[float]] = field(
        default_factory=lambda: dict.fromkeys(COMMON_WORDS, WORD_SHARES)
    )


def _char_counts(body: Column, rare: Column) -> Column:
    """Characters by class, in the order of ``CHAR_SHARES``; ``rare`` is the text without a-z."""
    named = [chars_of(rare, c) for c in ("A-Z", "0-9", SYMBOLS, r"\x20\x09-\x0D", r"\x{80}-\x{10FFFF}")]
    upper, digits, symbols, spaces, beyond = named
    other = F.length(rare) - upper - digits - symbols - spaces - beyond
    lower = F.length(body) - F.length(rare)
    return F.array(*(x.cast("double") for x in (upper, digits, symbols, spaces, other, beyond, lower)))


def _by_language(table: dict[str, list], lang: Column) -> Column:
    """The table's entry for a language; NULL for languages that it lacks."""
    entries = (part for code, values in table.items() for part in (F.lit(code), F.lit(values)))
    return F.try_element_at(F.create_map(*entries), lang)


def _word_counts(tokens: Column, lang: Column) -> Column:
    """How often each common word of the language occurs, then all other words."""
    any_common = sorted({w for common in COMMON_WORDS.values() for w in common})

    def counted(common: Column, found: Column) -> Column:
        each = F.transform(common, lambda c: F.size(F.filter(found, lambda w: w == c)).cast("double"))
        return let(each, lambda n: F.concat(n, F.array(F.size(tokens) - total(n))))

    return let(
        F.filter(tokens, lambda w: w.isin(any_common)),
        lambda found: let(_by_language(COMMON_WORDS, lang), lambda common: counted(common, found)),
    )


def _window_hashes(tokens: Column) -> Column:
    """One hash for every window of five words, in order of position."""
    return let(
        F.transform(tokens, lambda w: F.xxhash64(w)),
        lambda each: F.transform(
            F.slice(each, F.lit(1), F.size(each) - (WINDOW - 1)),
            lambda h, i: F.xxhash64(h, *(F.get(each, i + k) for k in range(1, WINDOW))),
        ),
    )


def _covered_words(hashes: Column) -> Column:
    """How many words lie inside windows that occur more than once.

    Equal windows are neighbours once sorted.  Each repeated window covers the
    words up to the next repeated one, five at most.
    """

    def repeated(ordered: Column) -> Column:
        def same(x: Column, other: Column) -> Column:
            return F.coalesce(x["hash"] == F.get(ordered, other)["hash"], F.lit(False))

        found = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.array_sort(F.transform(found, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(
            at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))
        )
        return F.aggregate(steps, F.lit(0), lambda acc, x: acc + x)

    pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    return let(F.array_sort(pairs), lambda ordered: let(repeated(ordered), covered))


def _repeat_words(tokens: Column) -> Column:
    """Words inside repeated five-word windows; most texts repeat none and skip the sort."""
    count = let(
        _window_hashes(tokens),
        lambda hashes: F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), _covered_words(hashes)
        ).otherwise(0),
    )
    return F.when(F.size(tokens) > WINDOW, count).otherwise(0).cast("long")


def judge_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Add the counts, distances and verdict of the quality rules to every document.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal
    to an earlier one), ``n_repeat_words`` (words in repeated five-word windows),
    ``char_distance``, ``word_distance``, ``base_failed`` and ``kept``; input
    columns of these names are replaced.

    NULL and blank texts have no words and fail.  A distance is NULL, and so
    never rejects, for texts too short to compare and for languages without
    reference shares.  Repeated rows are judged alike.
    """
    lines = F.filter(F.split("body", "\n", -1), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    judged = (
        docs.select(
            F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
            F.coalesce(F.col(text), F.lit("")).alias("body"),
            F.col(lang).alias("language"),
        )
        .withColumn("tokens", words(F.col("body")))
        .withColumn("chars", let(F.regexp_replace("body", "[a-z]+", ""), lambda x: _char_counts(F.col("body"), x)))
        .withColumn("n_words", F.size("tokens").cast("long"))
        .withColumn("word_chars", (F.length("body") - F.get("chars", F.lit(3))).cast("long"))
        .withColumn("n_symbols", F.get("chars", F.lit(2)).cast("long"))
        .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_repeat_words", _repeat_words(F.col("tokens")))
        .withColumn(
            "char_distance",
            F.when(
                F.length("body") >= rules.min_chars_to_compare,
                jensen_shannon(shares(F.col("chars")), _by_language(rules.char_shares, F.col("language"))),
            ),
        )
        .withColumn(
            "word_distance",
            F.when(
                F.col("n_words") >= rules.min_words_to_compare,
                jensen_shannon(
                    let(_word_counts(F.col("tokens"), F.col("language")), shares),
                    _by_language(rules.word_shares, F.col("language")),
                ),
            ),
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < rules.min_words)
            | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")),
        )
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (F.coalesce("char_distance", F.lit(0.0)) <= rules.max_char_distance)
            & (F.coalesce("word_distance", F.lit(0.0)) <= rules.max_word_distance),
        )
    )
    return judged.select(*(F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ADDED), *ADDED)
