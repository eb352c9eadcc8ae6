"""Folds over the loader's append-only audit events.

The event log has one row per phase event: ``run_id, entity, run_mode,
phase (extract|upload|load|transform), event (start|end|error),
event_time, rows_affected, message``.  Status is always derived from it,
never updated in place.

An attempt is ``(run_id, entity, run_mode)``.  Deliveries can repeat (the
same ``event_id`` twice, as identical rows) and arrive out of order.  The
folds here use only ``min``, ``max`` and ``bool_or``, which give the same
answer with or without repeats and in any order, so they need no
de-duplication shuffle and aggregate partially on the map side.  Only the
outputs that list events one per ``event_id`` de-duplicate, after
filtering down to the events they keep.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ATTEMPT = ["run_id", "entity", "run_mode"]
PHASES = ("extract", "upload", "load", "transform")
STATUS_PHASES = ("extract", "upload", "load")

NORMAL = "Normal"
REPROCESS = "Re-Process"
IN_PROGRESS = "In-Progress"
ERROR = "Error"
SUCCESS = "SUCCESS"

FACT_ENTITIES = ("PURCHASE_ORDERS",)
FEED_ENTITIES = ("CUSTOM_FORM",)

# The configured dimension list that decides whether a requested name is a
# dimension; any other name is treated as a fact.
DIMENSION_ENTITIES = (
    "CLASSES",
    "VENDORS",
    "TAX_ITEMS",
    "PAYMENT_TERMS",
    "FREIGHT_ESTIMATE",
    "SUBSIDIARIES",
    "CURRENCIES",
    "LOCATIONS",
    "EMPLOYEES",
    "ITEMS",
)


def last_phase(entity: Column | None = None) -> Column:
    """Feeds finish at ``load``; every other entity finishes at ``transform``."""
    e = entity if entity is not None else F.col("entity")
    return F.when(e.isin(*FEED_ENTITIES), F.lit("load")).otherwise(F.lit("transform"))


def _is(phase: str | None, event: str) -> Column:
    cond = F.col("event") == F.lit(event)
    if phase is not None:
        cond = (F.col("phase") == F.lit(phase)) & cond
    return cond


def status_aggregates() -> list[Column]:
    """Aggregates that fold one attempt's events into its status inputs."""
    aggs = [
        F.bool_or(_is(None, "error")).alias("_has_error"),
        F.bool_or((F.col("event") == "end") & (F.col("phase") == last_phase())).alias("_finished"),
    ]
    for p in STATUS_PHASES:
        aggs.append(F.min(F.when(_is(p, "start"), F.col("event_time"))).alias(f"{p}_start"))
        aggs.append(F.max(F.when(_is(p, "end"), F.col("event_time"))).alias(f"{p}_end"))
    return aggs


def status_columns() -> list[Column]:
    status = (
        F.when(F.col("_has_error"), F.lit(ERROR))
        .when(F.col("_finished"), F.lit(SUCCESS))
        .otherwise(F.lit(IN_PROGRESS))
    )
    return [
        *[F.col(c) for c in ATTEMPT],
        status.alias("job_status"),
        *[F.col(f"{p}_{e}") for p in STATUS_PHASES for e in ("start", "end")],
    ]


def job_status(events: DataFrame) -> DataFrame:
    """One status row per attempt: Error, SUCCESS or In-Progress, with phase times."""
    return events.groupBy(*ATTEMPT).agg(*status_aggregates()).select(*status_columns())


def message_log(events: DataFrame) -> DataFrame:
    """Error events projected into the message-log schema, one per event id."""
    errors = events.where(F.col("event") == "error").dropDuplicates(["event_id"])
    return errors.select(
        "event_id",
        F.col("run_id").alias("runid"),
        F.col("message").alias("message_desc"),
        F.col("entity").alias("target_table"),
        F.col("phase").alias("message_stage"),
        F.lit("ERROR").alias("message_type"),
        F.col("event_time").alias("message_timestamp"),
    )


def phase_durations(events: DataFrame) -> DataFrame:
    """Per attempt and phase with a start: start, end, whole seconds and failure."""
    g = events.groupBy(*ATTEMPT, "phase").agg(
        F.min(F.when(F.col("event") == "start", F.col("event_time"))).alias("started"),
        F.max(F.when(F.col("event") == "end", F.col("event_time"))).alias("ended"),
        F.bool_or(F.col("event") == "error").alias("failed"),
    )
    return g.where(F.col("started").isNotNull()).select(
        *ATTEMPT,
        "phase",
        "started",
        "ended",
        F.timestamp_diff("SECOND", F.col("started"), F.col("ended")).cast("bigint").alias("seconds"),
        "failed",
    )


def failed_entities(events: DataFrame) -> DataFrame:
    """Entities with a Normal-mode error per run, and whether a re-process finished."""
    earliest = F.min(
        F.when(
            (F.col("run_mode") == NORMAL) & (F.col("event") == "error"),
            F.struct("event_time", "event_id", "phase", "message"),
        )
    )
    recovered = F.bool_or(
        (F.col("run_mode") == REPROCESS) & (F.col("event") == "end") & (F.col("phase") == last_phase())
    )
    g = events.groupBy("run_id", "entity").agg(
        earliest.alias("_err"), F.coalesce(recovered, F.lit(False)).alias("recovered")
    )
    return g.where(F.col("_err").isNotNull()).select(
        "run_id",
        "entity",
        F.col("_err.phase").alias("failed_phase"),
        F.col("_err.message").alias("message"),
        "recovered",
    )


def last_success(events: DataFrame) -> DataFrame:
    """Per entity, the latest successful attempt and the number of successes."""
    attempts = events.groupBy(*ATTEMPT).agg(
        F.bool_or(F.col("event") == "error").alias("_has_error"),
        F.max(
            F.when((F.col("event") == "end") & (F.col("phase") == last_phase()), F.col("event_time"))
        ).alias("_finished_at"),
    )
    ok = attempts.where(F.col("_finished_at").isNotNull() & ~F.col("_has_error"))
    best = F.max(
        F.struct(
            F.col("_finished_at"),
            F.col("run_id"),
            (F.col("run_mode") == REPROCESS).alias("_reprocess"),
            F.col("run_mode"),
        )
    )
    g = ok.groupBy("entity").agg(best.alias("_best"), F.count(F.lit(1)).alias("successes"))
    return g.select(
        "entity",
        F.col("_best.run_id").alias("run_id"),
        F.col("_best.run_mode").alias("run_mode"),
        F.col("_best._finished_at").alias("finished_at"),
        "successes",
    )


def entity_kind(entity: Column) -> Column:
    return (
        F.when(entity.isin(*FACT_ENTITIES), F.lit("fact"))
        .when(entity.isin(*FEED_ENTITIES), F.lit("feed"))
        .otherwise(F.lit("dimension"))
    )


def fact_load_gate(events: DataFrame) -> DataFrame:
    """Which extracted entities may load: a fact only if no dimension of its run failed.

    First fold per ``(run_id, entity)`` (partial aggregation), then spread
    the run-wide flag over the small folded rows with a window on
    ``run_id``.
    """
    kind = entity_kind(F.col("entity"))
    per_entity = events.groupBy("run_id", "entity").agg(
        F.bool_or(_is("extract", "end")).alias("_extracted"),
        F.bool_or((kind == "dimension") & (F.col("run_mode") == NORMAL) & (F.col("event") == "error")).alias(
            "_dim_failed"
        ),
    )
    run_failed = F.bool_or(F.col("_dim_failed")).over(Window.partitionBy("run_id"))
    flagged = per_entity.select("run_id", "entity", "_extracted", run_failed.alias("_run_failed"))
    loadable = F.when(entity_kind(F.col("entity")) == "fact", ~F.col("_run_failed")).otherwise(F.lit(True))
    return flagged.where(F.col("_extracted")).select("run_id", "entity", loadable.alias("loadable"))


def latest_extracts(manifest: DataFrame) -> DataFrame:
    """Per entity, the most recently written extract; ties go to the greater run id.

    ``manifest`` has ``entity, run_id, written_at``.
    """
    g = manifest.groupBy("entity").agg(F.max(F.struct("written_at", "run_id")).alias("_m"))
    return g.select("entity", F.col("_m.run_id").alias("run_id"), F.col("_m.written_at").alias("written_at"))


def extract_manifest(events: DataFrame) -> DataFrame:
    """Extracts recorded in the event log: each extract ``end`` is a written extract."""
    return events.where(_is("extract", "end")).select(
        "entity", "run_id", "run_mode", F.col("event_time").alias("written_at")
    )


def reprocess_plan(
    names: DataFrame, events: DataFrame, run_id: int, dimensions: Sequence[str] = DIMENSION_ENTITIES
) -> DataFrame:
    """Split requested entity names into dimensions and facts for a re-process.

    ``names`` has one column ``entity``.  Unknown names count as facts.
    ``previously_extracted`` says whether the run already extracted it.
    """
    requested = names.select("entity").distinct()
    done = (
        events.where(_is("extract", "end") & (F.col("run_id") == F.lit(run_id)))
        .select("entity")
        .distinct()
        .withColumn("_done", F.lit(True))
    )
    joined = requested.join(done, "entity", "left")
    return joined.select(
        "entity",
        F.when(F.col("entity").isin(*dimensions), F.lit("dimension")).otherwise(F.lit("fact")).alias("kind"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(REPROCESS).alias("run_mode"),
        F.coalesce(F.col("_done"), F.lit(False)).alias("previously_extracted"),
    )


def row_reconciliation(events: DataFrame) -> DataFrame:
    """Per attempt, rows reported at the end of extract, load and transform, and whether they agree.

    ``matched`` compares extracted with loaded rows; it is NULL while
    either count is missing.  Repeated end events report the same count,
    so ``max`` folds them without de-duplication.
    """

    def rows_at(phase: str) -> Column:
        return F.max(F.when(_is(phase, "end"), F.col("rows_affected"))).alias(f"{phase}_rows")

    g = events.groupBy(*ATTEMPT).agg(rows_at("extract"), rows_at("load"), rows_at("transform"))
    return g.select(
        *ATTEMPT,
        "extract_rows",
        "load_rows",
        "transform_rows",
        (F.col("extract_rows") == F.col("load_rows")).alias("matched"),
    )
