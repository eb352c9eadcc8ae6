"""Runnable folds of the loader's audit events (the ``load_events`` table)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators import audit
from wharf.plans import runs
from wharf.plans.loads import Warehouse
from wharf.session import fresh_folder
from wharf.sources.tables import Sources, read_source

DEFAULT_REPROCESS_NAMES = ("VENDORS", "PURCHASE_ORDERS", "CUSTOM_FORM", "BOGUS")


def events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "load_events")


def job_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """One status row per run, entity and mode, with phase start and end times."""
    return audit.job_status(events(spark, source_dir))


def message_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error events appended to a message-log table, returned as written."""
    out = fresh_folder(spark, "message_log")
    audit.message_log(events(spark, source_dir)).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def run_phase_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per attempt and started phase: start, end, whole seconds between them, and failure."""
    return audit.phase_durations(events(spark, source_dir))


def failed_entities_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entities with an error in a normal run, its phase and message, and whether a re-process finished."""
    return audit.failed_entities(events(spark, source_dir))


def entity_last_success(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entity, the latest attempt that finished without error, and how many did."""
    return audit.last_success(events(spark, source_dir))


def fact_load_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and extracted entity, whether it may load: facts wait on every dimension of the run."""
    return audit.fact_load_gate(events(spark, source_dir))


def latest_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entity, the extract written last according to the event log."""
    return audit.latest_extracts(audit.extract_manifest(events(spark, source_dir)))


def load_row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per attempt, extracted versus loaded (and transformed) row counts from the event log."""
    return audit.row_reconciliation(events(spark, source_dir))


def earliest_run(ev: DataFrame) -> int:
    """The first run id in the log (one value)."""
    first = ev.agg(F.min("run_id")).first()[0]
    if first is None:
        raise ValueError("the event log is empty, so the run id must be given")
    return int(first)


def reprocess_entities(
    spark: SparkSession,
    source_dir: str,
    run_id: int | None = None,
    names: Sequence[str] = DEFAULT_REPROCESS_NAMES,
    feeds: Mapping[str, str] | None = None,
) -> DataFrame:
    """Redo named entities of an earlier run from the current source, under its run id.

    ``run_id`` defaults to the first run in the log.  ``feeds`` maps entities to their CSV feeds.
    """
    ev = events(spark, source_dir)
    rid = earliest_run(ev) if run_id is None else run_id
    wh = Warehouse(fresh_folder(spark, "reprocess_entities"))
    return runs.reprocess(spark, wh, Sources(spark, source_dir), names, rid, feeds=feeds, events=ev)


# The same folds as DuckDB SQL over load_events, for the tests.

_LAST = "CASE WHEN entity = 'CUSTOM_FORM' THEN 'load' ELSE 'transform' END"

JOB_STATUS_SQL = f"""
SELECT run_id, entity, run_mode,
       CASE WHEN bool_or(event = 'error') THEN 'Error'
            WHEN bool_or(event = 'end' AND phase = {_LAST}) THEN 'SUCCESS'
            ELSE 'In-Progress' END AS job_status,
       min(CASE WHEN phase = 'extract' AND event = 'start' THEN event_time END) AS extract_start,
       max(CASE WHEN phase = 'extract' AND event = 'end' THEN event_time END) AS extract_end,
       min(CASE WHEN phase = 'upload' AND event = 'start' THEN event_time END) AS upload_start,
       max(CASE WHEN phase = 'upload' AND event = 'end' THEN event_time END) AS upload_end,
       min(CASE WHEN phase = 'load' AND event = 'start' THEN event_time END) AS load_start,
       max(CASE WHEN phase = 'load' AND event = 'end' THEN event_time END) AS load_end
FROM load_events GROUP BY run_id, entity, run_mode
"""

MESSAGE_LOG_SQL = """
SELECT DISTINCT event_id, run_id AS runid, message AS message_desc, entity AS target_table,
       phase AS message_stage, 'ERROR' AS message_type, event_time AS message_timestamp
FROM load_events WHERE event = 'error'
"""

PHASE_DURATIONS_SQL = """
SELECT * FROM (
  SELECT run_id, entity, run_mode, phase,
         min(CASE WHEN event = 'start' THEN event_time END) AS started,
         max(CASE WHEN event = 'end' THEN event_time END) AS ended,
         date_diff('second', min(CASE WHEN event = 'start' THEN event_time END),
                   max(CASE WHEN event = 'end' THEN event_time END))::BIGINT AS seconds,
         bool_or(event = 'error') AS failed
  FROM load_events GROUP BY run_id, entity, run_mode, phase
) WHERE started IS NOT NULL
"""

FAILED_ENTITIES_SQL = f"""
WITH errs AS (
  SELECT run_id, entity, phase, message,
         row_number() OVER (PARTITION BY run_id, entity ORDER BY event_time, event_id) AS rn
  FROM load_events WHERE run_mode = 'Normal' AND event = 'error'
),
rec AS (
  SELECT DISTINCT run_id, entity FROM load_events
  WHERE run_mode = 'Re-Process' AND event = 'end' AND phase = {_LAST}
)
SELECT e.run_id, e.entity, e.phase AS failed_phase, e.message,
       (r.run_id IS NOT NULL) AS recovered
FROM errs e LEFT JOIN rec r ON r.run_id = e.run_id AND r.entity = e.entity
WHERE e.rn = 1
"""

LAST_SUCCESS_SQL = f"""
WITH att AS (
  SELECT run_id, entity, run_mode,
         max(CASE WHEN event = 'end' AND phase = {_LAST} THEN event_time END) AS finished_at,
         bool_or(event = 'error') AS has_error
  FROM load_events GROUP BY run_id, entity, run_mode
),
ok AS (SELECT * FROM att WHERE finished_at IS NOT NULL AND NOT has_error),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY entity) AS successes,
         row_number() OVER (PARTITION BY entity
                            ORDER BY finished_at DESC, run_id DESC,
                                     CASE WHEN run_mode = 'Re-Process' THEN 0 ELSE 1 END) AS rn
  FROM ok
)
SELECT entity, run_id, run_mode, finished_at, successes::BIGINT AS successes FROM ranked WHERE rn = 1
"""

FACT_LOAD_GATE_SQL = """
WITH extracted AS (
  SELECT DISTINCT run_id, entity FROM load_events WHERE phase = 'extract' AND event = 'end'
),
failed_runs AS (
  SELECT DISTINCT run_id FROM load_events
  WHERE event = 'error' AND run_mode = 'Normal'
    AND entity NOT IN ('PURCHASE_ORDERS', 'CUSTOM_FORM')
)
SELECT x.run_id, x.entity,
       CASE WHEN x.entity = 'PURCHASE_ORDERS' THEN f.run_id IS NULL ELSE TRUE END AS loadable
FROM extracted x LEFT JOIN failed_runs f ON f.run_id = x.run_id
"""

LATEST_EXTRACT_SQL = """
SELECT entity, run_id, event_time AS written_at FROM (
  SELECT entity, run_id, event_time,
         row_number() OVER (PARTITION BY entity ORDER BY event_time DESC, run_id DESC) AS rn
  FROM load_events WHERE phase = 'extract' AND event = 'end'
) WHERE rn = 1
"""

REPROCESS_ENTITIES_SQL = """
WITH names(entity, landed_rows) AS (VALUES
  ('VENDORS', (SELECT count(*) FROM vendor_master WHERE date_last_modified >= TIMESTAMP '1900-01-01')),
  ('PURCHASE_ORDERS', (SELECT count(*) FROM transactions
                       WHERE transaction_type = 'Purchase Order' AND date_last_modified >= TIMESTAMP '1900-01-01')),
  ('CUSTOM_FORM', (SELECT count(*) FROM custom_lists)),
  ('BOGUS', NULL)),
r AS (SELECT min(run_id) AS run_id FROM load_events)
SELECT n.entity,
       CASE WHEN n.entity IN ('CLASSES', 'VENDORS', 'TAX_ITEMS', 'PAYMENT_TERMS', 'FREIGHT_ESTIMATE',
                              'SUBSIDIARIES', 'CURRENCIES', 'LOCATIONS', 'EMPLOYEES', 'ITEMS')
            THEN 'dimension' ELSE 'fact' END AS kind,
       r.run_id::BIGINT AS run_id, 'Re-Process' AS run_mode,
       EXISTS (SELECT 1 FROM load_events e
               WHERE e.entity = n.entity AND e.run_id = r.run_id
                 AND e.phase = 'extract' AND e.event = 'end') AS previously_extracted,
       n.landed_rows::BIGINT AS landed_rows
FROM names n, r
"""

ROW_RECONCILIATION_SQL = """
SELECT run_id, entity, run_mode,
       max(CASE WHEN phase = 'extract' AND event = 'end' THEN rows_affected END) AS extract_rows,
       max(CASE WHEN phase = 'load' AND event = 'end' THEN rows_affected END) AS load_rows,
       max(CASE WHEN phase = 'transform' AND event = 'end' THEN rows_affected END) AS transform_rows,
       max(CASE WHEN phase = 'extract' AND event = 'end' THEN rows_affected END)
         = max(CASE WHEN phase = 'load' AND event = 'end' THEN rows_affected END) AS matched
FROM load_events GROUP BY run_id, entity, run_mode
"""
