"""Whole runs: post-load transforms and the nightly load of every entity.

A nightly run extracts, lands and stages every dimension, gates the fact
on the dimensions' outcome (a fact loads only if no dimension of the run
failed), loads the fact incrementally, applies each entity's transform
steps to its staged rows and logs every phase.  Its status is folded from
its own event log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.operators import audit
from wharf.operators.columns import FULL_LOAD_MARK
from wharf.plans import entities
from wharf.plans.loads import (
    PUBLISH,
    RunLog,
    Stage,
    Warehouse,
    append_rows,
    apply_steps,
    committed_mark,
    ingest_feed,
    load_dimension,
    load_entity,
    load_fact,
    loads_to_take_in,
    log_steps,
    read_events,
    read_messages,
)
from wharf.plans.snapshots import reprocess_fact
from wharf.session import fresh_folder
from wharf.sources import landing, staging
from wharf.sources.tables import Sources

Steps = Sequence[tuple[str, str]]

#: Facts are staged as increments, which final tables merge by this key.
FACT_KEY = "transaction_id"

# Transform of the staged purchase-order extract into the current-order
# table: back to source types, then the latest version per transaction.
PURCHASE_ORDER_STEPS: Steps = (
    (
        "type",
        """
        SELECT RunID,
               CAST(transaction_id AS BIGINT) AS transaction_id,
               tranid, status,
               to_timestamp_ntz(date_last_modified, 'yyyy-MM-dd HH:mm:ss') AS date_last_modified,
               total_amount,
               CAST(entity_id AS BIGINT) AS entity_id
        FROM staged
        """,
    ),
    (
        # A version that several runs extracted keeps the first one's id.
        "latest",
        """
        SELECT transaction_id, v.RunID, v.tranid, v.status, v.date_last_modified, v.total_amount, v.entity_id
        FROM (
          SELECT transaction_id,
                 max(struct(date_last_modified IS NOT NULL AS has_time, date_last_modified, status, -RunID AS first,
                            RunID, tranid, total_amount, entity_id)) AS v
          FROM type GROUP BY transaction_id
        )
        """,
    ),
)

FACT = "PURCHASE_ORDERS"
FINAL_SCHEMA = (
    "transaction_id long, RunID long, tranid string, status string, date_last_modified timestamp_ntz, "
    "total_amount decimal(18,2), entity_id long, published_run long"
)


def final_orders(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The final purchase-order table; empty before the first transform."""
    return staging.read_table_or_empty(spark, wh.table(FACT.lower()), T.StructType.fromDDL(FINAL_SCHEMA))


def post_load_transform(
    spark: SparkSession, source_dir: str, run_id: int = 1, steps: Steps = PURCHASE_ORDER_STEPS
) -> DataFrame:
    """Load the purchase-order fact, then publish the result of ``steps``, all or nothing."""
    wh = Warehouse(fresh_folder(spark, "post_load_transform"))
    load_fact(spark, wh, Sources(spark, source_dir), run_id)
    transform_entity(spark, wh, FACT, steps, RunLog(spark, wh.log, run_id))
    return final_orders(spark, wh)


def transform_step_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that each transform step affected: a first load of the source, then all its later changes."""
    wh = Warehouse(fresh_folder(spark, "transform_step_log"))
    for run_id, shown_at in ((1, None), (2, dt.datetime.max)):
        load_fact(spark, wh, Sources(spark, source_dir, shown_at), run_id)
        transform_entity(spark, wh, FACT, PURCHASE_ORDER_STEPS, RunLog(spark, wh.log, run_id))
    return read_messages(spark, wh).drop("message_timestamp")


#: Runs of a history: the run id and the time at which it sees the source (NULL: before any change).
HISTORY_RUNS = ((1, None), (2, dt.datetime(2016, 1, 11)), (3, dt.datetime(2016, 1, 21)))


def po_fact_reprocess_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three incremental loads as the source changes, then the second one redone; all rows landed at the end.

    The redo sees the source as it is by then and starts at the latest mark.
    """
    wh = Warehouse(fresh_folder(spark, "po_fact_reprocess_history"))
    for run_id, shown_at in HISTORY_RUNS:
        load_fact(spark, wh, Sources(spark, source_dir, shown_at), run_id)
    now = Sources(spark, source_dir, dt.datetime.max)
    reprocess_fact(spark, wh, now, 2, committed_mark(spark, wh.marks, FACT))
    return landing.read_landing(spark, wh.landing, FACT).drop("run_id", "load_date")


def publish_steps(entity: str) -> tuple[Steps, str]:
    """Steps that move an entity's staged rows to its final table as they are.

    View names carry the entity, so several entities can publish at once.
    """
    view = f"staged_{entity.lower()}"
    return ((f"published_{entity.lower()}", f"SELECT * FROM {view}"),), view


def transform_entity(
    spark: SparkSession,
    wh: Warehouse,
    entity: str,
    steps: Steps,
    log: RunLog,
    input_view: str = "staged",
    publish: Stage | None = None,
) -> None:
    """Move what was loaded to the entity's final table and log each step.

    A dimension's table is replaced by its staged snapshot.  A fact's table takes in
    every load that it has not taken in yet, so what an earlier failed transform left
    out comes with the next one.  A load that is taken in twice changes nothing.
    """
    log.event(entity, "transform", "start")
    try:
        if entity in entities.FACTS:
            loads = loads_to_take_in(spark, wh, entity)
            runs = sorted({(r["load_date"], r["run_id"]) for r in loads.collect()})
            if not runs:
                log.event(entity, "transform", "end", rows=0)
                log.flush()
                return
            loads = spark.createDataFrame(loads.collect(), loads.schema)
            rows, key = landing.read_runs(spark, wh.landing, entity, runs), FACT_KEY
        else:
            loads, rows, key = None, staging.read_table(spark, wh.staging(entity)), None
        res = apply_steps(spark, rows, steps, wh.table(entity.lower()), input_view, key, log.run_id, publish)
        if loads is not None:
            append_rows(loads, wh.taken_in)
        log_steps(spark, wh, entity, log.run_id, res.step_rows, log.clock)
        log.event(entity, "transform", "end", rows=res.step_rows[PUBLISH])
    except Exception as exc:
        log.event(entity, "transform", "error", message=f"transform failed for {entity}: {type(exc).__name__}")
    log.flush()


def _load_dimensions(
    spark: SparkSession, wh: Warehouse, src: Sources, run_id: int, dimensions: Sequence[str], parallel: int
) -> list[str]:
    """Load independent dimensions concurrently; returns those that loaded.

    Each runs as its own Spark jobs from its own thread (Spark schedules
    concurrent jobs of one session side by side) with its own run log.
    """

    def one(entity: str) -> str | None:
        try:
            load_dimension(spark, wh, src, entity, run_id, log=RunLog(spark, wh.log, run_id))
            return entity
        except Exception:
            return None

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        done = list(pool.map(one, dimensions))
    return [e for e in done if e is not None]


def nightly_load(
    spark: SparkSession,
    wh: Warehouse,
    src: Sources,
    run_id: int,
    dimensions: Sequence[str] = tuple(entities.DIMENSIONS),
    transforms: Mapping[str, Steps] | None = None,
    parallel: int = 4,
    feeds: Mapping[str, str] | None = None,
    publish: Stage | None = None,
) -> DataFrame:
    """One normal run over all entities; returns the run's job status.

    ``feeds`` maps entities to the folders or files of their CSV feeds.  ``publish``
    replaces how the fact's final table is written.
    """
    transforms = dict(transforms or {"PURCHASE_ORDERS": PURCHASE_ORDER_STEPS})
    log = RunLog(spark, wh.log, run_id)
    loaded = _load_dimensions(spark, wh, src, run_id, dimensions, parallel)
    for entity, path in (feeds or {}).items():
        try:
            ingest_feed(spark, wh, entity, path, run_id, log.clock().date(), RunLog(spark, wh.log, run_id))
        except Exception:
            # The log has the error; a missing feed stops no other entity.
            continue
    # The fact gate: a fact loads only if no dimension of this run failed.
    run_events = log.events().where(F.col("run_id") == run_id)
    dimension_errors = run_events.where(
        (audit.entity_kind(F.col("entity")) == "dimension") & (F.col("event") == "error")
    )
    blocked = dimension_errors.limit(1).count() > 0 or len(loaded) < len(dimensions)
    for fact in entities.FACTS:
        if blocked:
            # The fact is extracted and landed as usual, but not loaded.
            mark = committed_mark(spark, wh.marks, fact)
            log.event(fact, "extract", "start")
            earlier = landing.run_load_dates(spark, wh.landing, fact, run_id)
            day = earlier[0] if earlier else log.clock().date()
            landed = landing.write_landing(entities.FACTS[fact](src, run_id, mark), wh.landing, fact, day, run_id)
            log.event(fact, "extract", "end", rows=landed.rows)
            log.event(fact, "load", "error", message=f"load of {fact} blocked by a failed dimension")
            log.flush()
            continue
        try:
            load_fact(spark, wh, src, run_id, entity=fact, log=log)
            loaded.append(fact)
        except Exception:
            continue
    def transform(entity: str) -> None:
        own_log = RunLog(spark, wh.log, run_id)
        if not staging.committed_versions(spark, wh.staging(entity)):
            own_log.event(entity, "transform", "start")
            own_log.event(entity, "transform", "end", rows=0)
            own_log.flush()
        elif entity in transforms:
            transform_entity(spark, wh, entity, transforms[entity], own_log, publish=publish)
        else:
            steps, view = publish_steps(entity)
            transform_entity(spark, wh, entity, steps, own_log, view)

    # Entities with their own steps use the shared view names and run one
    # at a time; plain publishes run side by side.
    own = [e for e in loaded if e in transforms]
    plain = [e for e in loaded if e not in transforms]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(transform, plain))
    for entity in own:
        transform(entity)
    return audit.job_status(log.events().where(F.col("run_id") == run_id))


def reprocess(
    spark: SparkSession,
    wh: Warehouse,
    src: Sources,
    names: Sequence[str],
    run_id: int,
    transforms: Mapping[str, Steps] | None = None,
    feeds: Mapping[str, str] | None = None,
    events: DataFrame | None = None,
) -> DataFrame:
    """Redo the named entities under an earlier run id, from the current source.

    Names in the dimension list are re-extracted as snapshots, known facts
    from their committed mark, feeds are fetched again; each overwrites only its own
    ``run_id`` landing partition (under the date that run was landed with),
    reloads staging and runs the entity's transform, logged in
    ``Re-Process`` mode.  Names without a source count as facts and are logged as errors.

    Returns one row per name: its kind, whether ``events`` (by default the warehouse's
    own log) says that the run extracted it before, and ``landed_rows``.
    """
    requested = spark.createDataFrame([(n,) for n in names], "entity string")
    plan = audit.reprocess_plan(requested, read_events(spark, wh.log) if events is None else events, run_id)
    transforms = dict(transforms or {FACT: PURCHASE_ORDER_STEPS})
    log = RunLog(spark, wh.log, run_id, run_mode=audit.REPROCESS)
    landed = []
    # Names and their kinds: as few rows as the request has.
    plan = spark.createDataFrame(plan.collect(), plan.schema)
    for entity in sorted({n for n in names if n is not None}):
        if entity in (feeds or {}):
            done = ingest_feed(spark, wh, entity, feeds[entity], run_id, log.clock().date(), log)
        elif entity in entities.DIMENSIONS:
            extract = entities.DIMENSIONS[entity](src, run_id, FULL_LOAD_MARK)
            done = load_entity(spark, wh, entity, extract, run_id, log.clock().date(), log)
        elif entity in entities.FACTS:
            extract = entities.FACTS[entity](src, run_id, committed_mark(spark, wh.marks, entity))
            done = load_entity(spark, wh, entity, extract, run_id, log.clock().date(), log)
        else:
            log.event(entity, "extract", "error", message=f"no extract is defined for {entity}")
            log.flush()
            continue
        landed.append((entity, done.rows))
        if entity in transforms:
            transform_entity(spark, wh, entity, transforms[entity], log)
        elif entity not in (feeds or {}):
            steps, view = publish_steps(entity)
            transform_entity(spark, wh, entity, steps, log, view)
    return plan.join(F.broadcast(spark.createDataFrame(landed, "entity string, landed_rows long")), "entity", "left")


def nightly_load_run(
    spark: SparkSession, source_dir: str, run_id: int = 1, feeds: Mapping[str, str] | None = None
) -> DataFrame:
    """A normal run of every dimension, feed and the fact into a fresh warehouse."""
    wh = Warehouse(fresh_folder(spark, "nightly_load_run"))
    return nightly_load(spark, wh, Sources(spark, source_dir), run_id, feeds=feeds)


CURRENT_PURCHASE_ORDERS_TYPED_SQL = """
SELECT transaction_id, 1::BIGINT AS RunID, translate(tranid, chr(10) || chr(13), '') AS tranid,
       translate(status, chr(10) || chr(13), '') AS status, date_last_modified, total_amount, entity_id,
       1::BIGINT AS published_run
FROM (
  SELECT t.*, row_number() OVER (
           PARTITION BY transaction_id
           ORDER BY (date_last_modified IS NOT NULL) DESC, date_last_modified DESC NULLS LAST,
                    status DESC NULLS LAST) AS rn
  FROM transactions t
  WHERE transaction_type = 'Purchase Order' AND date_last_modified >= TIMESTAMP '1900-01-01'
) WHERE rn = 1
"""

# The three runs of the history as DuckDB SQL: what each sees, and from which mark.
_HISTORY = """
shown AS (
  SELECT *, NULL::TIMESTAMP AS arrived_at FROM transactions
  UNION ALL BY NAME SELECT * FROM transaction_changes
),
po AS (SELECT * FROM shown WHERE transaction_type = 'Purchase Order'),
tops AS (
  SELECT max(date_last_modified) FILTER (arrived_at IS NULL) AS m1,
         max(date_last_modified) FILTER (arrived_at IS NULL OR arrived_at <= TIMESTAMP '2016-01-11') AS m2,
         max(date_last_modified) FILTER (arrived_at IS NULL OR arrived_at <= TIMESTAMP '2016-01-21') AS m3
  FROM po
)"""

REPROCESS_HISTORY_SQL = f"""
WITH {_HISTORY},
landed AS (
  SELECT po.*, 1 AS run FROM po WHERE arrived_at IS NULL AND date_last_modified IS NOT NULL
  UNION ALL SELECT po.*, 2 FROM po, tops WHERE date_last_modified >= m3
  UNION ALL SELECT po.*, 3 FROM po, tops
            WHERE (arrived_at IS NULL OR arrived_at <= TIMESTAMP '2016-01-21') AND date_last_modified >= m2
)""" + entities.PURCHASE_ORDERS_EXTRACT_SQL.replace("1::BIGINT AS RunID", "run::BIGINT AS RunID").split("FROM transactions")[0] + "FROM landed"

CATCH_UP_SQL = f"""
WITH {_HISTORY},
loaded AS (
  SELECT po.*, 1 AS run FROM po WHERE arrived_at IS NULL AND date_last_modified IS NOT NULL
  UNION ALL SELECT po.*, 2 FROM po, tops
            WHERE (arrived_at IS NULL OR arrived_at <= TIMESTAMP '2016-01-11') AND date_last_modified >= m1
  UNION ALL SELECT po.*, 3 FROM po, tops
            WHERE (arrived_at IS NULL OR arrived_at <= TIMESTAMP '2016-01-21') AND date_last_modified >= m2
)
SELECT transaction_id, date_last_modified, status, total_amount, run::INTEGER AS loaded_run,
       CASE WHEN run = 1 THEN 1 ELSE 3 END::INTEGER AS published_run
FROM loaded
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY date_last_modified DESC, status DESC, run) = 1
"""

STEP_LOG_SQL = f"""
WITH {_HISTORY},
staged AS (
  SELECT po.*, 1 AS run FROM po WHERE arrived_at IS NULL AND date_last_modified IS NOT NULL
  UNION ALL SELECT po.*, 2 FROM po, tops WHERE date_last_modified >= m1
),
newest AS (
  SELECT * FROM staged QUALIFY row_number() OVER (PARTITION BY run, transaction_id ORDER BY date_last_modified DESC, status DESC) = 1
),
changed AS (
  SELECT n.* FROM newest n LEFT JOIN newest old ON n.run = 2 AND old.run = 1 AND old.transaction_id = n.transaction_id
  WHERE old.run IS NULL OR (n.date_last_modified, n.status) > (old.date_last_modified, old.status)
),
counts AS (
  SELECT r.run, 'type' AS step, (SELECT count(*) FROM staged s WHERE s.run = r.run) AS n FROM range(1, 3) r(run)
  UNION ALL SELECT r.run, 'latest', (SELECT count(*) FROM newest s WHERE s.run = r.run) FROM range(1, 3) r(run)
  UNION ALL SELECT r.run, 'publish', (SELECT count(*) FROM changed s WHERE s.run = r.run) FROM range(1, 3) r(run)
)
SELECT run::BIGINT AS runid, 'PURCHASE_ORDERS' AS target_table, step AS message_stage, 'Info' AS message_type,
       n || ' row(s) affected.' AS message_desc, n::BIGINT AS rows_affected
FROM counts
"""
