"""The landing area: every extract kept under its entity, load date and run id.

Layout: ``<root>/<ENTITY>/load_date=<yyyy-MM-dd>/run_id=<n>/part-*.parquet``.
A run writes straight to its own folder, so it replaces only its own rows and
earlier runs stay.  An empty extract leaves a file that has only the schema.
Reads filter on the partition columns, which Spark turns into partition
pruning: only the chosen run's files are opened.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


RUN_FOLDER = "load_date={}/run_id={}"


@dataclass
class Landed:
    path: str
    rows: int
    metrics: dict


def entity_path(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/{entity}"


def run_folder(root: str, entity: str, load_date: dt.date, run_id: int) -> str:
    return f"{entity_path(root, entity)}/{RUN_FOLDER.format(load_date.isoformat(), run_id)}"


def write_landing(
    df: DataFrame,
    root: str,
    entity: str,
    load_date: dt.date,
    run_id: int,
    metrics: dict[str, Column] | None = None,
) -> Landed:
    """Write ``df`` as the ``(load_date, run_id)`` partition of ``entity``.

    ``metrics`` are extra aggregate expressions observed during the same
    write (for example the greatest modification time, which becomes the
    next high-water mark); the row count is always observed.
    """
    obs = Observation(f"landing_{entity}")
    exprs = [F.count(F.lit(1)).alias("rows")]
    exprs += [e.alias(k) for k, e in (metrics or {}).items()]
    df.observe(obs, *exprs).write.mode("overwrite").parquet(run_folder(root, entity, load_date, run_id))
    got = dict(obs.get)
    return Landed(entity_path(root, entity), int(got.pop("rows")), got)


def read_landing(
    spark: SparkSession,
    root: str,
    entity: str,
    run_id: int | None = None,
    load_date: dt.date | None = None,
) -> DataFrame:
    """Read an entity's landed extracts, optionally one run or one date only."""
    df = spark.read.parquet(entity_path(root, entity))
    df = df.withColumn("run_id", F.col("run_id").cast("bigint")).withColumn(
        "load_date", F.col("load_date").cast("date")
    )
    if run_id is not None:
        df = df.where(F.col("run_id") == F.lit(run_id))
    if load_date is not None:
        df = df.where(F.col("load_date") == F.lit(load_date))
    return df


def read_runs(spark: SparkSession, root: str, entity: str, runs: Sequence[tuple[dt.date, int]]) -> DataFrame:
    """The extracts of ``(load_date, run_id)`` pairs, as they were written; no other folder is looked at."""
    return spark.read.parquet(*[run_folder(root, entity, day, run_id) for day, run_id in runs])


def landed_partitions(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """``(load_date, run_id, rows)`` for every partition present."""
    return (
        read_landing(spark, root, entity)
        .groupBy("load_date", "run_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def run_load_dates(spark: SparkSession, root: str, entity: str, run_id: int) -> list[dt.date]:
    """The load dates under which ``run_id`` was landed, the first one first; only folder names are read."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{entity_path(root, entity)}/{RUN_FOLDER.format('*', run_id)}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(dt.date.fromisoformat(f.getPath().getParent().getName().partition("=")[2]) for f in found)
