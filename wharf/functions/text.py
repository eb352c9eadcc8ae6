"""Text cleansing expressions applied to whole columns.

The extracts are loaded positionally from line-oriented files, so embedded
line breaks are either turned into spaces (dimension snapshots), deleted
(the purchase-order fact) or kept (subsidiaries).  All of these are single
``translate``/``replace`` calls that stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LF = "\n"
CR = "\r"
REPLACEMENT_CHAR = "�"


def newlines_to_space(c: Column) -> Column:
    """Each LF and each CR becomes one space, so CRLF becomes two spaces."""
    return F.translate(c, LF + CR, "  ")


def newlines_removed(c: Column) -> Column:
    """Delete every LF and CR, leaving other characters alone."""
    return F.translate(c, LF + CR, "")


def newlines_prefixed(c: Column, prefix: str = "") -> Column:
    """Put ``prefix`` before each LF and CR; the empty default changes nothing."""
    if prefix == "":
        return c
    return F.replace(
        F.replace(c, F.lit(LF), F.lit(prefix + LF)), F.lit(CR), F.lit(prefix + CR)
    )


def replace_invalid_chars(c: Column, substitute: str = "?") -> Column:
    """Replace each invalid UTF-8 sequence with ``substitute``.

    Values decoded by a reader already carry U+FFFD for bad bytes; values
    built from raw bytes are made valid first.  Both end up as ``?``.
    """
    return F.replace(F.make_valid_utf8(c), F.lit(REPLACEMENT_CHAR), F.lit(substitute))


def concat_label(*cols: Column, sep: str = " ") -> Column:
    """Join label parts with ``sep``, skipping NULL parts; NULL when all are NULL."""
    any_present = cols[0].isNotNull()
    for c in cols[1:]:
        any_present = any_present | c.isNotNull()
    return F.when(any_present, F.concat_ws(sep, *cols))
