"""Rendering of typed source values as the text that extracts carry.

Extract files are text, so ids, times and flags are rendered once, in the
final projection, with built-in expressions:

- integral ids become digits; fractional ids (sources that store ids as
  floating point) go through ``decimal(38,0)`` so ``1.0`` becomes ``1`` and
  large values never turn into ``1.0E7``;
- timestamps become ``yyyy-MM-dd HH:mm:ss`` on a 24-hour clock;
- text goes through a cleansing rule; other types pass through.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

TextRule = Callable[[Column], Column] | None


def id_text(c: Column, dtype: T.DataType) -> Column:
    """Render a numeric id as whole-number text without a fractional part."""
    if isinstance(dtype, T.IntegralType):
        return c.cast("string")
    return c.cast("decimal(38,0)").cast("string")


def timestamp_text(c: Column, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Format a timestamp to the second."""
    return F.date_format(c, fmt)


def ntz_text(c: Column) -> Column:
    """Render a timestamp without zone to the second, with no time-zone conversion.

    ``date_format`` would first cast to a zoned timestamp in the session time
    zone, which moves wall times that fall into a daylight-saving gap.
    """
    return F.substring(c.cast("string"), 1, 19)


def parse_timestamp(c: Column, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Parse text in ``fmt`` into a timestamp without time zone."""
    return F.to_timestamp_ntz(c, F.lit(fmt))


def render_column(name: str, dtype: T.DataType, text_rule: TextRule) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.IntegralType):
        out = id_text(c, dtype)
    elif isinstance(dtype, T.TimestampNTZType):
        out = ntz_text(c)
    elif isinstance(dtype, (T.TimestampType, T.DateType)):
        out = timestamp_text(c)
    elif isinstance(dtype, T.StringType) and text_rule is not None:
        out = text_rule(c)
    else:
        out = c
    return out.alias(name)


def render(df: DataFrame, text_rule: TextRule, keep: tuple[str, ...] = ()) -> DataFrame:
    """Render every column by its type in one projection.

    Columns named in ``keep`` pass through unchanged (for example a ``RunID``
    stamp that must stay a number).
    """
    return df.select(
        *[
            F.col(f.name) if f.name in keep else render_column(f.name, f.dataType, text_rule)
            for f in df.schema.fields
        ]
    )


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp-without-zone literal holding exactly ``value``'s wall time.

    ``F.lit(datetime)`` would make a zoned timestamp in the Python process's
    zone, and casting it applies the session zone; text casts apply neither.
    """
    return F.lit(value.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")
