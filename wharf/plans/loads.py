"""Loading entities: extract, land, publish, stage, log, and advance marks.

One entity load is three phases, each logged as ``start`` and ``end`` (or
``error``) events in the append-only run log:

- **extract**: the entity's plan runs once and its rows are written as
  the ``(load_date, run_id)`` partition of the landing area; the row count
  and the greatest modification time are observed during that write, so no
  second pass is needed;
- **upload**: the landed partition is published by appending a manifest
  record (entity, run, date, rows, time), which readers of "the latest
  extract" follow;
- **load**: the staging table is replaced from the landed partition, as a
  new committed version, so readers never see a partial table.

Facts are incremental.  Their rows are those modified at or after the
committed mark, and the next mark (the greatest extracted time) is
committed only after the load succeeded, so a failed load leaves mark and
staging unchanged and a rerun of the same run id replaces its own landing
partition and staging version without duplicates.  An empty increment is a
success with zero rows that changes neither.

Each finished fact load is recorded.  A final table records in turn which loads it
has taken in, so a transform that failed is made up for by the next one.

Marks are kept as an append-only table of ``(entity, previous, current,
committed)`` records; the committed mark is the ``current`` of the latest
committed record.  Nothing is updated in place.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.render import parse_timestamp
from wharf.operators.audit import NORMAL
from wharf.operators.columns import FULL_LOAD_MARK, as_mark, stamp_feed
from wharf.operators.versions import merged_versions
from wharf.plans import entities
from wharf.sources import landing, staging
from wharf.sources.csv import bulk_load, read_feed
from wharf.sources.tables import Sources

MODIFIED = entities.MODIFIED

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("run_mode", T.StringType()),
        T.StructField("phase", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("rows_affected", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)

MARK_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("previous", T.TimestampNTZType()),
        T.StructField("current", T.TimestampNTZType()),
        T.StructField("committed", T.BooleanType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("seq", T.LongType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("run_mode", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)

# One row for each finished load of a fact, and one for each load that a final table took in.
LOAD_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("load_id", T.StringType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("runid", T.LongType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("message_stage", T.StringType()),
        T.StructField("message_type", T.StringType()),
        T.StructField("message_desc", T.StringType()),
        T.StructField("rows_affected", T.LongType()),
        T.StructField("message_timestamp", T.TimestampNTZType()),
    ]
)

Clock = Callable[[], dt.datetime]


def wall_clock() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def append_rows(df: DataFrame, path: str) -> None:
    """Append control rows (events, manifest records, marks) as a new folder of their own.

    The rows are few, so they go out as one file.  Writers never share Spark's temporary commit folder, so concurrent
    appends (entities loading side by side) cannot disturb each other.
    """
    df.coalesce(1).write.mode("errorifexists").parquet(f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows appended under ``path``; empty when nothing was appended yet."""
    if not landing.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


@dataclass
class Warehouse:
    """Folder layout of one warehouse under ``root``."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def manifest(self) -> str:
        return f"{self.root}/manifest"

    @property
    def log(self) -> str:
        return f"{self.root}/log/events"

    @property
    def messages(self) -> str:
        return f"{self.root}/log/messages"

    @property
    def marks(self) -> str:
        return f"{self.root}/marks"

    @property
    def loads(self) -> str:
        return f"{self.root}/loads"

    @property
    def taken_in(self) -> str:
        return f"{self.root}/taken_in"

    def staging(self, entity: str) -> str:
        return f"{self.root}/staging/{entity.lower()}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


@dataclass
class RunLog:
    """Collects phase events of one run and appends them to the event log.

    Events are control records (a handful per entity), buffered on the
    Spark driver and appended in one small write per flush.
    """

    spark: SparkSession
    path: str
    run_id: int
    run_mode: str = NORMAL
    clock: Clock = wall_clock
    pending: list[tuple] = field(default_factory=list)

    def event(self, entity: str, phase: str, event: str, rows: int | None = None, message: str | None = None):
        eid = uuid.uuid4().int >> 65
        self.pending.append(
            (eid, self.run_id, entity, self.run_mode, phase, event, self.clock(), rows, message)
        )

    def flush(self) -> None:
        if not self.pending:
            return
        append_rows(self.spark.createDataFrame(self.pending, EVENT_SCHEMA), self.path)
        self.pending = []

    def events(self) -> DataFrame:
        self.flush()
        return read_events(self.spark, self.path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return read_appended(spark, path, EVENT_SCHEMA)


def log_steps(spark: SparkSession, wh: Warehouse, entity: str, run_id: int, step_rows: Mapping[str, int], clock: Clock) -> None:
    """Append one message for each transform step, with the number of rows it affected."""
    rows = [
        (run_id, entity, label, "Info", f"{n} row(s) affected.", n, clock()) for label, n in step_rows.items()
    ]
    append_rows(spark.createDataFrame(rows, MESSAGE_SCHEMA), wh.messages)


def read_messages(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_appended(spark, wh.messages, MESSAGE_SCHEMA)


# Marks ---------------------------------------------------------------------


def read_marks(spark: SparkSession, path: str) -> DataFrame:
    return read_appended(spark, path, MARK_SCHEMA)


def append_marks(spark: SparkSession, path: str, records: DataFrame) -> None:
    """Append mark records; earlier records are never rewritten."""
    append_rows(records.select(*[F.col(f.name).cast(f.dataType) for f in MARK_SCHEMA.fields]), path)


def committed_marks(marks: DataFrame) -> DataFrame:
    """``(entity, mark)``: the current value of each entity's latest committed record."""
    latest = marks.where(F.col("committed")).groupBy("entity").agg(
        F.max(F.struct("recorded_at", "seq", "current")).alias("_m")
    )
    return latest.select("entity", F.col("_m.current").alias("mark"))


def committed_mark(spark: SparkSession, path: str, entity: str) -> dt.datetime:
    """The committed mark of one entity, or the full-load mark when there is none."""
    if not landing.exists(spark, path):
        return FULL_LOAD_MARK
    rows = committed_marks(read_marks(spark, path)).where(F.col("entity") == entity).collect()
    return rows[0]["mark"] if rows else FULL_LOAD_MARK


def propose_marks(candidates: DataFrame, marks: DataFrame, succeeded: DataFrame) -> DataFrame:
    """Next marks: ``(entity, previous, current, committed)``.

    ``candidates`` has ``(entity, modified)`` for the extracted rows,
    ``marks`` the committed ``(entity, mark)``, ``succeeded`` the entities
    whose load succeeded.  The proposal is the greatest extracted time (the
    old mark when nothing was extracted); it is committed only for
    succeeded loads, and otherwise stays at the old mark.
    """
    top = candidates.groupBy("entity").agg(F.max("modified").alias("_top"))
    ok = succeeded.select("entity").distinct().withColumn("_ok", F.lit(True))
    m = marks.join(top, "entity", "left").join(ok, "entity", "left")
    committed = F.coalesce(F.col("_ok"), F.lit(False))
    current = F.when(committed, F.coalesce(F.col("_top"), F.col("mark"))).otherwise(F.col("mark"))
    return m.select(
        "entity",
        F.col("mark").alias("previous"),
        current.alias("current"),
        committed.alias("committed"),
    )


# Loads ---------------------------------------------------------------------


@dataclass
class LoadResult:
    entity: str
    run_id: int
    rows: int
    load_date: dt.date
    previous_mark: dt.datetime | None = None
    new_mark: dt.datetime | None = None
    staged: bool = False


Stage = Callable[[SparkSession, DataFrame, str], object]


def _publish(spark: SparkSession, wh: Warehouse, entity: str, run_id: int, run_mode: str,
             load_date: dt.date, rows: int, clock: Clock) -> None:
    append_rows(spark.createDataFrame([(entity, run_id, run_mode, load_date, rows, clock())], MANIFEST_SCHEMA), wh.manifest)


def read_manifest(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_appended(spark, wh.manifest, MANIFEST_SCHEMA)


def load_entity(
    spark: SparkSession,
    wh: Warehouse,
    entity: str,
    extract: DataFrame,
    run_id: int,
    load_date: dt.date,
    log: RunLog,
    clock: Clock = wall_clock,
    stage: Stage | None = None,
    modified_col: str | None = None,
    skip_empty: bool = False,
) -> LoadResult:
    """Run the extract, land it, publish it and replace the entity's staging table.

    ``stage`` replaces the staging table from the landed rows; by default a
    new committed version of the Parquet staging table.  With
    ``skip_empty`` an empty extract leaves staging as it was.

    A run that was landed before keeps its first load date, so a rerun on a
    later day replaces the run's rows.
    """
    stage = stage or (lambda s, df, path: staging.replace_table(s, df, path))
    metrics = {}
    if modified_col is not None:
        metrics["max_modified"] = F.max(parse_timestamp(F.col(modified_col)))
    try:
        log.event(entity, "extract", "start")
        earlier = landing.run_load_dates(spark, wh.landing, entity, run_id)
        load_date = earlier[0] if earlier else load_date
        for other in earlier[1:]:
            landing.write_landing(extract.limit(0), wh.landing, entity, other, run_id)
        landed = landing.write_landing(extract, wh.landing, entity, load_date, run_id, metrics)
        log.event(entity, "extract", "end", rows=landed.rows)
    except Exception as exc:
        log.event(entity, "extract", "error", message=f"extract failed for {entity}: {type(exc).__name__}")
        log.flush()
        raise
    result = LoadResult(entity, run_id, landed.rows, load_date, new_mark=landed.metrics.get("max_modified"))
    log.event(entity, "upload", "start")
    try:
        _publish(spark, wh, entity, run_id, log.run_mode, load_date, landed.rows, clock)
        log.event(entity, "upload", "end")
    except Exception as exc:
        log.event(entity, "upload", "error", message=f"upload failed for {entity}: {type(exc).__name__}")
        log.flush()
        raise
    log.event(entity, "load", "start")
    try:
        if not (skip_empty and landed.rows == 0):
            rows = landing.read_runs(spark, wh.landing, entity, [(load_date, run_id)])
            stage(spark, rows.select(*extract.columns), wh.staging(entity))
            result.staged = True
            if entity in entities.FACTS:
                record_loads(spark, wh, entity, [(load_date, run_id)])
        log.event(entity, "load", "end", rows=landed.rows if result.staged else 0)
    except Exception as exc:
        log.event(entity, "load", "error", message=f"load failed for {entity}: {type(exc).__name__}")
        log.flush()
        raise
    log.flush()
    return result


def record_loads(spark: SparkSession, wh: Warehouse, entity: str, runs: Sequence[tuple[dt.date, int]]) -> None:
    rows = [(entity, run_id, day, uuid.uuid4().hex) for day, run_id in runs]
    append_rows(spark.createDataFrame(rows, LOAD_SCHEMA), wh.loads)


def loads_to_take_in(spark: SparkSession, wh: Warehouse, entity: str) -> DataFrame:
    """Finished loads of ``entity`` that its final table has not taken in, those of failed transforms among them."""
    loaded = read_appended(spark, wh.loads, LOAD_SCHEMA).where(F.col("entity") == entity)
    return loaded.join(read_appended(spark, wh.taken_in, LOAD_SCHEMA), "load_id", "left_anti").select(*loaded.columns)


def load_file(spark: SparkSession, path: str, schema: T.StructType, table_path: str) -> int:
    """Replace a typed staging table by a backslash-escaped CSV extract; returns the table's new version.

    All columns are written, so every line is checked in full: one malformed line fails the load
    and leaves the table as it was.
    """
    return staging.replace_table(spark, bulk_load(spark, path, schema), table_path, schema)


def load_dimension(
    spark: SparkSession,
    wh: Warehouse,
    src: Sources,
    entity: str,
    run_id: int,
    mark=None,
    load_date: dt.date | None = None,
    log: RunLog | None = None,
    clock: Clock = wall_clock,
    **params,
) -> LoadResult:
    """Snapshot one dimension into landing and staging."""
    log = log or RunLog(spark, wh.log, run_id, clock=clock)
    extract = entities.DIMENSIONS[entity](src, run_id, mark, **params)
    return load_entity(spark, wh, entity, extract, run_id, load_date or clock().date(), log, clock)


def load_fact(
    spark: SparkSession,
    wh: Warehouse,
    src: Sources,
    run_id: int,
    entity: str = "PURCHASE_ORDERS",
    mark=None,
    load_date: dt.date | None = None,
    log: RunLog | None = None,
    clock: Clock = wall_clock,
    stage: Stage | None = None,
) -> LoadResult:
    """Incremental fact load from the committed mark (or an explicit ``mark``).

    Commits the next mark only after the load succeeded; an empty
    increment changes neither mark nor staging.
    """
    log = log or RunLog(spark, wh.log, run_id, clock=clock)
    previous = as_mark(mark) if mark is not None else committed_mark(spark, wh.marks, entity)
    extract = entities.FACTS[entity](src, run_id, previous)
    result = load_entity(
        spark, wh, entity, extract, run_id, load_date or clock().date(), log, clock,
        stage=stage, modified_col=MODIFIED, skip_empty=True,
    )
    result.previous_mark = previous
    if result.rows > 0 and result.new_mark is not None:
        rec = spark.createDataFrame(
            [(entity, previous, result.new_mark, True, run_id, clock(), time.time_ns())], MARK_SCHEMA
        )
        append_marks(spark, wh.marks, rec)
    else:
        result.new_mark = previous
    return result


# Post-load transforms ----------------------------------------------------------


#: Label of the step that writes the target.
PUBLISH = "publish"


@dataclass
class StepsResult:
    table: DataFrame
    version: int
    step_rows: dict[str, int]


@dataclass
class CountedStep:
    """A step's result, counted where a later step reads it."""

    label: str
    rows: DataFrame
    seen: Observation

    @classmethod
    def of(cls, label: str, rows: DataFrame) -> CountedStep:
        seen = Observation(f"{label}-{uuid.uuid4().hex}")
        return cls(label, rows.observe(seen, F.count(F.lit(1)).alias("rows")), seen)

    def count(self, plan: str) -> int:
        """Rows of the step, from the write with this plan if it read the step once."""
        return int(self.seen.get["rows"]) if plan.count(self.seen._name) == 1 else self.rows.count()


def apply_steps(
    spark: SparkSession,
    staged: DataFrame,
    steps: Sequence[tuple[str, str]],
    target_path: str,
    input_view: str = "staged",
    key: str | None = None,
    run_id: int | None = None,
    publish: Stage | None = None,
) -> StepsResult:
    """Run ordered, labelled SQL steps over staged data and publish the last one.

    Each step's result is registered as a temporary view under its label,
    so later steps can read earlier ones; the input is the view
    ``input_view``.  Names already taken in the session are refused, and
    the views are dropped afterwards.  Any failing step raises before anything is published;
    the publish itself is a new committed version of the target, so the
    target changes all at once or not at all.

    With a ``key`` the staged rows are an increment: the target keeps its rows
    and holds the latest version per key, with the run that brought it as
    ``published_run``.  The last step must then return the key,
    ``date_last_modified`` and ``status``.

    ``step_rows`` has the rows of every step, counted during the one write, and under
    ``publish`` the rows that were added to the target or replaced in it.
    """
    if not steps:
        raise ValueError("no transform steps")
    for name in [input_view, *[label for label, _ in steps]]:
        if spark.catalog.tableExists(name):
            raise ValueError(f"view or table {name!r} already exists in this session")
    views = [input_view]
    staged.createOrReplaceTempView(input_view)
    try:
        counted = []
        for label, sql in steps:
            counted.append(CountedStep.of(label, spark.sql(sql)))
            counted[-1].rows.createOrReplaceTempView(label)
            views.append(label)
        published, changed = counted[-1].rows, F.lit(True)
        if key is not None:
            incoming = published.withColumn("published_run", F.lit(run_id).cast("long"))
            current = staging.read_table_or_empty(spark, target_path, incoming.schema)
            published, changed = merged_versions(current, incoming, key), F.col("changed")
        done = Observation()
        written = published.observe(done, F.count_if(changed).alias("rows"))
        written = written if key is None else written.drop("changed")
        plan = written._jdf.queryExecution().analyzed().toString()
        (publish or staging.replace_table)(spark, written, target_path)
        counts = {step.label: step.count(plan) for step in counted}
        counts[PUBLISH] = int(done.get["rows"])
        return StepsResult(staging.read_table(spark, target_path), staging.committed_versions(spark, target_path)[-1], counts)
    finally:
        for v in views:
            spark.catalog.dropTempView(v)


# Flat-file feeds -----------------------------------------------------------------


def ingest_feed(
    spark: SparkSession,
    wh: Warehouse,
    entity: str,
    path: str,
    run_id: int,
    load_date: dt.date,
    log: RunLog | None = None,
    clock: Clock = wall_clock,
    delimiter: str = ",",
) -> LoadResult:
    """Read a headed CSV feed as text, stamp it, land it and replace its staging table.

    The stamped feed has ``RunID`` first and the feed's first column last;
    header names are kept.  Feeds finish at the load phase.
    """
    log = log or RunLog(spark, wh.log, run_id, clock=clock)
    stamped = stamp_feed(read_feed(spark, path, delimiter), run_id)
    return load_entity(spark, wh, entity, stamped, run_id, load_date, log, clock)
