"""Column expressions on small hand-made rows, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from wharf.functions import (
    concat_label,
    decrypt_hex,
    encrypt_hex,
    id_text,
    newlines_prefixed,
    newlines_removed,
    newlines_to_space,
    replace_invalid_chars,
)
from wharf.functions.render import ntz_text, render
from pyspark.sql import types as T

TEXTS = [None, "", "null", "a\nb", "a\r\nb", "\r", "x\ty", " outer ", 'q"uote', "back\\slash", "Zoë"]


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_newline_rules(spark):
    df = _one_col(spark, TEXTS)
    got = df.select(
        newlines_to_space(F.col("v")).alias("s"),
        newlines_removed(F.col("v")).alias("r"),
        newlines_prefixed(F.col("v")).alias("p"),
        newlines_prefixed(F.col("v"), "\\").alias("b"),
    ).collect()
    for v, row in zip(TEXTS, got):
        if v is None:
            assert row == (None, None, None, None)
            continue
        assert row["s"] == v.replace("\n", " ").replace("\r", " ")
        assert row["r"] == v.replace("\n", "").replace("\r", "")
        assert row["p"] == v
        assert row["b"] == v.replace("\n", "\\\n").replace("\r", "\\\r")


def test_crlf_gives_two_spaces(spark):
    assert _one_col(spark, ["a\r\nb"]).select(newlines_to_space(F.col("v"))).first()[0] == "a  b"


def test_id_text_for_integral_and_floating_ids(spark):
    longs = _one_col(spark, [1, None, 10_000_000, 0], "bigint")
    assert [r[0] for r in longs.select(id_text(F.col("v"), T.LongType())).collect()] == ["1", None, "10000000", "0"]
    doubles = _one_col(spark, [1.0, None, 10_000_000.0, 42.0], "double")
    got = [r[0] for r in doubles.select(id_text(F.col("v"), T.DoubleType())).collect()]
    assert got == ["1", None, "10000000", "42"]


def test_timestamp_text_drops_fraction_and_keeps_wall_time(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ'2015-03-08 02:30:00' AS a, TIMESTAMP_NTZ'2014-01-01 00:00:00.123456' AS b, "
        "CAST(NULL AS TIMESTAMP_NTZ) AS c"
    )
    row = df.select(ntz_text(F.col("a")), ntz_text(F.col("b")), ntz_text(F.col("c"))).first()
    assert tuple(row) == ("2015-03-08 02:30:00", "2014-01-01 00:00:00", None)


def test_render_keeps_decimals_and_doubles(spark):
    df = spark.sql("SELECT 5 AS id, CAST(12.50 AS DECIMAL(18,2)) AS amt, 2.0 AS d, 'a\nb' AS t")
    out = render(df, newlines_to_space).first()
    assert out["id"] == "5" and str(out["amt"]) == "12.50" and out["t"] == "a b"


def test_concat_label_skips_nulls(spark):
    df = spark.createDataFrame([("1", "A"), (None, "A"), ("1", None), (None, None), ("", "")], "c string, n string")
    got = [r[0] for r in df.select(concat_label(F.col("c"), F.col("n"))).collect()]
    assert got == ["1 A", "A", "1", None, " "]


def test_invalid_bytes_become_question_marks(spark):
    df = spark.range(1).select(
        F.concat(F.lit("a"), F.unhex(F.lit("FF")).cast("string"), F.lit("b")).alias("v"),
        F.lit("fine").alias("w"),
    )
    row = df.select(replace_invalid_chars(F.col("v")), replace_invalid_chars(F.col("w"))).first()
    assert tuple(row) == ("a?b", "fine")


def test_decrypt_round_trip_and_bad_values(spark):
    key = "0123456789abcdef"  # made up for the test
    df = _one_col(spark, ["someone@example.test", None, "Zoë", ""])
    sealed = df.select(encrypt_hex(F.col("v"), key).alias("h"))
    assert all(r[0] is None or r[0] == r[0].upper() for r in sealed.collect())
    back = [r[0] for r in sealed.select(decrypt_hex(F.col("h"), key)).collect()]
    assert back == ["someone@example.test", None, "Zoë", ""]
    junk = _one_col(spark, ["00FF", "not hex"]).select(decrypt_hex(F.col("v"), key)).collect()
    assert [r[0] for r in junk] == [None, None]


def test_mark_literals_keep_wall_time_in_any_session_zone(spark):
    import datetime as dt

    from wharf.operators.columns import mark_literal

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(
            mark_literal(dt.datetime(2015, 3, 8, 2, 30)).cast("string").alias("a"),
            mark_literal("2015-03-08 02:30:00").cast("string").alias("b"),
        ).first()
        assert tuple(row) == ("2015-03-08 02:30:00", "2015-03-08 02:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
