"""Column expressions for words and distances shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it.

    Spark evaluates an expression inside a lambda again for every element, and
    a large array used there would cost the square of its length.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The whitespace-separated words of a text; NULL and blank texts have none."""
    inner = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(inner) > 0, F.split(inner, SPACE_RUN, -1)).otherwise(
        F.array().cast("array<string>")
    )


def chars_of(text: Column, char_class: str) -> Column:
    """How many code points of ``text`` belong to a regular-expression class like ``a-z``."""
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", "")).cast("long")


def total(values: Column) -> Column:
    """Sum of an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def shares(counts: Column) -> Column:
    """Counts as shares of their sum; all zero when there is nothing to count."""
    return let(
        F.greatest(total(counts), F.lit(1.0)), lambda whole: F.transform(counts, lambda x: x / whole)
    )


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two histograms given as shares."""

    def half(a, b):
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    divergence = total(F.zip_with(p, q, lambda a, b: (half(a, b) + half(b, a)) / 2))
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))
