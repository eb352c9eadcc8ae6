"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.session import fresh_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it from there.

    Later steps then neither compute it again nor lose it with an executor.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def splittable(df: DataFrame) -> DataFrame:
    """Deal aggregated rows out anew before they join the rows they came from.

    Both sides of the join are then plain shuffles, and adaptive execution can
    split a key that very many rows carry over several tasks.
    """
    return df.hint("rebalance")


def text_id(text: Column) -> Column:
    """The first 64 bits of the SHA-256 of a text, as a number; NULL counts as empty."""
    return F.conv(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 16), 16, -10).cast("long")


def distinct_texts(docs: DataFrame, doc_id: str, text: str, keep_row: bool = False) -> DataFrame:
    """Each different text once: ``text_id``, ``first_id`` (its smallest id), ``n_copies``, ``body``.

    With ``keep_row``, ``row`` has the other columns of the row with the smallest id.

    Copies are merged before the shuffle, so a text that fills a third of the
    table is no load on any one task.  The table is bucketed by ``text_id``:
    what is found per text joins it without moving texts again.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"texts_{uuid.uuid4().hex}"
    others = [F.col(f"`{c}`") for c in docs.columns if c != text] if keep_row else []
    row = [F.struct(F.xxhash64(*others).alias("hash"), F.struct(*others).alias("row")).alias("hashed")] if others else []
    first_row = [F.min_by("hashed", F.struct("id", "hashed.hash"))["row"].alias("row")] if others else []
    (
        docs.select(text_id(F.col(text)).alias("text_id"), F.col(doc_id).alias("id"), F.col(text).alias("body"), *row)
        .where(F.length("body") > 0)
        .groupBy("text_id")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n_copies"), F.first("body").alias("body"), *first_row)
        .write.bucketBy(buckets, "text_id")
        .option("path", fresh_folder(spark, "texts"))
        .saveAsTable(name)
    )
    texts = spark.table(name)
    # The frame knows its files and buckets by now; dropping an external table leaves both.
    spark.sql(f"DROP TABLE {name}")
    return texts
