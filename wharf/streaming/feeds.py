"""Structured Streaming versions of the event log and the purchase-order feed.

Sources are folders of Parquet files read with ``readStream``; a file name
pattern picks one table out of a shared folder.  Every query keeps its
progress (and state) in a checkpoint folder, so a stopped query restarts
where it stopped.  File sinks are exactly-once through their commit log;
``foreachBatch`` sinks write each batch as a new committed table version,
so a replayed batch rewrites the same content.

- **Event landing**: ``dropDuplicates`` on ``event_id`` keeps one row per
  event however often it is delivered.  Late events must be kept whatever
  their time, so there is no watermark and the state holds every id seen;
  use the RocksDB state store provider so that state lives on local disk
  of the executors and in the checkpoint, not in memory.
- **Job status**: a streaming aggregation per attempt with the same folds
  as the batch job status (``min``, ``max``, ``bool_or``), which repeated
  and out-of-order events cannot change.  The whole status table (one row
  per attempt, far smaller than the event log) is republished each batch.
- **Change table**: purchase-order rows, de-duplicated on all columns,
  rendered and run-stamped like the incremental extract.
- **Current state**: each batch of changes is merged into the current table by
  the commutative, idempotent latest-version rule, whatever checkpoint it came with.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wharf.functions.text import newlines_removed
from wharf.operators import audit
from wharf.operators.columns import filter_by_type
from wharf.operators.versions import latest_versions, merge_latest
from wharf.plans import entities
from wharf.session import fresh_folder
from wharf.sources import staging
from wharf.sources.tables import table_path


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder`` as its Parquet files arrive.

    A table stored as a folder is streamed from that folder; a table stored
    as single files (``name.parquet``, ``name_2.parquet`` ...) is picked out
    of the shared folder by file name.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}{{,_[0-9]*}}.parquet").parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def unique_events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["event_id"])


def land_unique_events(events: DataFrame, sink: str, checkpoint: str) -> None:
    """Append each event once to the Parquet table at ``sink``."""
    q = (
        unique_events(events)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


def publish_status(events: DataFrame, table: str, checkpoint: str) -> None:
    """Keep the per-attempt status table current as events arrive."""
    folded = events.groupBy(*audit.ATTEMPT).agg(*audit.status_aggregates())

    def publish(batch: DataFrame, batch_id: int) -> None:
        staging.replace_table(batch.sparkSession, batch.select(*audit.status_columns()), table)

    q = (
        folded.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


def purchase_order_changes(transactions: DataFrame, run_id: int) -> DataFrame:
    """Distinct purchase-order rows with a time, rendered and stamped like the extract.

    Rows are compared in all columns, so rows that differ only in which text
    is NULL stay apart.
    """
    po = filter_by_type(transactions, "transaction_type", entities.PURCHASE_ORDER)
    distinct = po.where(F.col(entities.MODIFIED).isNotNull()).dropDuplicates()
    return entities.finish(distinct, run_id, newlines_removed)


def land_changes(changes: DataFrame, sink: str, checkpoint: str) -> None:
    q = (
        changes.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


CURRENT_COLUMNS = (
    "transaction_id", "tranid", "transaction_type", "entity_id", "currency_id", "status",
    "approval_status", "closed", "trandate", "date_last_modified", "total_amount", "memo",
)


def merge_into_current(
    changes: DataFrame, table: str, checkpoint: str, columns: Sequence[str] = CURRENT_COLUMNS
) -> None:
    """Merge each batch of purchase-order changes into the current state, the table ``table/current``.

    A batch is reduced to one version per order and merged with the current table,
    so earlier changes are not read again.  The merge keeps the latest versions in any
    order of batches, and a batch merged twice changes nothing.
    """
    wanted = filter_by_type(changes, "transaction_type", entities.PURCHASE_ORDER).select(*columns)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = staging.read_table_or_empty(spark, f"{table}/current", wanted.schema)
        staging.replace_table(spark, merge_latest(current, latest_versions(batch)), f"{table}/current")

    q = (
        wanted.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


def _job(spark: SparkSession, name: str, body: Callable[[str, str], None], read: Callable[[str], DataFrame]):
    root = fresh_folder(spark, name)
    out, ck = f"{root}/table", f"{root}/checkpoint"
    body(out, ck)
    return read(out)


def load_events_stream_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the audit event stream with each event once."""
    return _job(
        spark,
        "load_events_stream_dedup",
        lambda out, ck: land_unique_events(stream_table(spark, source_dir, "load_events"), out, ck),
        lambda out: spark.read.parquet(out),
    )


def load_events_stream_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the job-status table current from the audit event stream."""
    return _job(
        spark,
        "load_events_stream_status",
        lambda out, ck: publish_status(stream_table(spark, source_dir, "load_events"), out, ck),
        lambda out: staging.read_table(spark, out),
    )


def po_changes_stream(spark: SparkSession, source_dir: str, run_id: int = 1) -> DataFrame:
    """Keep a de-duplicated, cleansed, run-stamped purchase-order change table."""
    return _job(
        spark,
        "po_changes_stream",
        lambda out, ck: land_changes(
            purchase_order_changes(stream_table(spark, source_dir, "transactions"), run_id), out, ck
        ),
        lambda out: spark.read.parquet(out),
    )


def current_schema(spark: SparkSession, source_dir: str):
    return spark.read.parquet(table_path(source_dir, "transactions")).select(*CURRENT_COLUMNS).schema


def po_current_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the purchase-order change stream into a current-state table."""
    schema = current_schema(spark, source_dir)
    return _job(
        spark,
        "po_current_upsert",
        lambda out, ck: merge_into_current(stream_table(spark, source_dir, "transactions"), out, ck),
        lambda out: staging.read_table_or_empty(spark, f"{out}/current", schema),
    )


PO_CHANGES_SQL = entities.PURCHASE_ORDERS_EXTRACT_SQL.replace(
    "FROM transactions\n", "FROM (SELECT DISTINCT * FROM transactions) AS transactions\n"
).replace("AND date_last_modified >= TIMESTAMP '1900-01-01 00:00:00'", "AND date_last_modified IS NOT NULL")

PO_CURRENT_SQL = """
SELECT transaction_id, tranid, transaction_type, entity_id, currency_id, status, approval_status,
       closed, trandate, date_last_modified, total_amount, memo
FROM (
  SELECT t.*, row_number() OVER (
           PARTITION BY transaction_id
           ORDER BY (date_last_modified IS NOT NULL) DESC, date_last_modified DESC NULLS LAST,
                    status DESC NULLS LAST) AS rn
  FROM transactions t WHERE transaction_type = 'Purchase Order'
) WHERE rn = 1
"""

UNIQUE_EVENTS_SQL = "SELECT DISTINCT * FROM load_events"
