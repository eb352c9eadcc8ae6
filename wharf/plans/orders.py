"""Purchase orders over time: who approved them, how they moved on, and what the nightly loads missed.

These jobs read every version that the source has shown: the ``transactions`` table and
its later changes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.functions.text import newlines_removed
from wharf.operators.audit import NORMAL
from wharf.operators.chains import steps_up
from wharf.operators.columns import RUN_ID, filter_by_type
from wharf.operators.increments import Run, behind_source, extracting_runs, nightly, with_marks
from wharf.operators.profile import merged_profiles, profile_sketches
from wharf.operators.versions import latest_versions
from wharf.plans import entities
from wharf.plans.loads import MANIFEST_SCHEMA, RunLog, Warehouse, append_rows, load_entity, record_loads, wall_clock
from wharf.plans.runs import FACT, PURCHASE_ORDER_STEPS, transform_entity
from wharf.session import fresh_folder
from wharf.sources import landing
from wharf.sources.tables import ARRIVED, read_source, with_changes

#: A month of nightly loads, one at the start of each day.
NIGHTLY_RUNS = tuple(nightly(dt.date(2016, 1, 1), dt.date(2016, 2, 1)))

TIME = entities.MODIFIED


def all_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every purchase-order row that the source has shown, with ``arrived_at``."""
    return filter_by_type(with_changes(spark, source_dir, "transactions"), "transaction_type", entities.PURCHASE_ORDER)


def po_approval_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many levels above its creator each current purchase order was approved; NULL outside their chain."""
    orders = filter_by_type(read_source(spark, source_dir, "transactions"), "transaction_type", entities.PURCHASE_ORDER)
    current = latest_versions(orders.select("transaction_id", TIME, "status", "created_by_id", "po_approver_id", "total_amount"))
    staff = read_source(spark, source_dir, "employees")
    approved = current.where("po_approver_id is not null")
    found = steps_up(staff, approved, "employee_id", "supervisor_id", "created_by_id", "po_approver_id")
    return found.select(
        "transaction_id", "created_by_id", "po_approver_id", F.col("steps").cast("int").alias("levels_above"), "total_amount"
    )


def po_status_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """From when to when each purchase order held each status."""
    versions = all_versions(spark, source_dir).where(F.col(TIME).isNotNull())
    # Of several versions at one time the greatest status counts; repeated rows merge before the shuffle.
    versions = versions.groupBy("transaction_id", TIME).agg(F.max("status").alias("status"))
    by_time = Window.partitionBy("transaction_id").orderBy(TIME)
    numbered = versions.select(
        "*", F.lag("status").over(by_time).alias("before"), F.row_number().over(by_time).alias("n"),
        F.count("*").over(Window.partitionBy("transaction_id")).alias("all"),
    )
    starts = numbered.where("before is null or before <> status")
    until, next_n = F.lead(TIME).over(by_time), F.lead("n").over(by_time)
    return starts.select(
        "transaction_id", "status", F.col(TIME).alias("valid_from"), until.alias("valid_to"),
        F.timestamp_diff("SECOND", F.col(TIME), until).cast("long").alias("seconds"),
        (F.coalesce(next_n, F.col("all") + 1) - F.col("n")).cast("long").alias("versions"),
    )


def po_month_end_order_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and amounts in each status and currency at the end of every month.

    An order is added where it stands at the end of a month and taken off again where it
    next changes.  Sums of these changes give the book, whatever the number of months that
    an order stays as it is.
    """
    versions = all_versions(spark, source_dir).where(F.col(TIME).isNotNull())
    month = F.trunc(F.col(TIME).cast("date"), "month").alias("month")
    last = F.max(F.struct(TIME, "status", "currency_id", "total_amount")).alias("v")
    standing = versions.groupBy("transaction_id", month).agg(last)
    until = F.lead("month").over(Window.partitionBy("transaction_id").orderBy("month"))
    amount = F.col("v.total_amount").cast("decimal(38,2)")
    moves = standing.withColumn("until", until).select(
        F.inline(
            F.array(
                F.struct(F.col("month"), F.lit(1).alias("sign")),
                F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")),
            )
        ),
        "v.status", "v.currency_id", amount.alias("amount"),
    )
    changes = moves.where("month is not null").groupBy("status", "currency_id", "month").agg(
        F.sum("sign").alias("orders"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))).alias("priced"),
        F.sum(F.when(F.col("sign") > 0, F.col("amount")).otherwise(-F.col("amount"))).alias("amount"),
    )
    # From here on there is one row for each status, currency and month.
    everything = Window.partitionBy(F.lit(1))
    lines = changes.withColumn("last", F.max("month").over(everything)).groupBy("status", "currency_id").agg(
        F.min("month").alias("first"), F.first("last").alias("last"), F.map_from_entries(F.collect_list(F.struct("month", F.struct("orders", "priced", "amount")))).alias("changes")
    )
    months = lines.select("status", "currency_id", "changes", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("status", "currency_id").orderBy("month")
    change = F.try_element_at("changes", F.col("month"))
    book = months.select(
        "month", "status", "currency_id",
        F.sum(F.coalesce(change["orders"], F.lit(0))).over(so_far).cast("long").alias("orders"),
        F.sum(F.coalesce(change["priced"], F.lit(0))).over(so_far).alias("priced"),
        F.sum(change["amount"]).over(so_far).cast("decimal(38,2)").alias("total_amount"),
    )
    return book.where("orders > 0").select(
        "month", "status", "currency_id", "orders", F.when(F.col("priced") > 0, F.col("total_amount")).alias("total_amount")
    )


# The nightly loads of a month -------------------------------------------------


def po_source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase orders that a month of nightly loads missed or left outdated."""
    versions = all_versions(spark, source_dir).select("transaction_id", TIME, "status", ARRIVED)
    return _missed(versions, with_marks(versions, NIGHTLY_RUNS))


def _missed(versions: DataFrame, runs: Sequence[Run]) -> DataFrame:
    loaded = F.coalesce(F.size(extracting_runs(runs)) > 0, F.lit(False))
    return behind_source(versions.withColumn("loaded", loaded))


def nightly_extracts(versions: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """The extracts of all runs, as each run alone would land them; ``RunID`` tells them apart."""
    rows = versions.withColumn("_run", F.explode(extracting_runs(runs))).drop(ARRIVED)
    return entities.finish(rows, F.col("_run"), newlines_removed).drop("_run")


def land_nightly_runs(spark: SparkSession, wh: Warehouse, versions: DataFrame, runs: Sequence[Run]) -> None:
    """Land the extracts of all runs in one write, and record them as loaded."""
    extracts = nightly_extracts(versions, runs)
    day = F.create_map(*[F.lit(v) for r in runs for v in (r.run_id, r.at.date())])
    placed = extracts.withColumn("load_date", F.element_at(day, F.col(RUN_ID).cast("int"))).withColumn("run_id", F.col(RUN_ID))
    placed.write.partitionBy("load_date", "run_id").parquet(landing.entity_path(wh.landing, FACT))
    rows = {r["run_id"]: r["rows"] for r in landing.landed_partitions(spark, wh.landing, FACT).collect()}
    landed = [r for r in runs if r.run_id in rows]
    record_loads(spark, wh, FACT, [(r.at.date(), r.run_id) for r in landed])
    manifest = [(FACT, r.run_id, NORMAL, r.at.date(), rows[r.run_id], r.at) for r in landed]
    append_rows(spark.createDataFrame(manifest, MANIFEST_SCHEMA), wh.manifest)


def repair(spark: SparkSession, wh: Warehouse, versions: DataFrame, missed: DataFrame, run_id: int, day: dt.date) -> None:
    """Load the newest versions of the missed orders as a run of its own, whatever the mark, which stays."""
    newest = latest_versions(versions.drop(ARRIVED).join(missed.select("transaction_id"), "transaction_id", "left_semi"))
    ordered = newest.select(*[c for c in versions.columns if c != ARRIVED])
    log = RunLog(spark, wh.log, run_id)
    load_entity(spark, wh, FACT, entities.finish(ordered, run_id, newlines_removed), run_id, day, log)
    transform_entity(spark, wh, FACT, PURCHASE_ORDER_STEPS, log)


def po_repair_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """A month of nightly loads, then a run that loads what they missed; returns that run's extract."""
    wh = Warehouse(fresh_folder(spark, "po_repair_load"))
    versions = all_versions(spark, source_dir)
    runs = with_marks(versions, NIGHTLY_RUNS)
    land_nightly_runs(spark, wh, versions, runs)
    run_id, day = runs[-1].run_id + 1, runs[-1].at.date()
    missed = _missed(versions.select("transaction_id", TIME, "status", ARRIVED), runs)
    repair(spark, wh, versions, missed, run_id, day)
    return landing.read_runs(spark, wh.landing, FACT, [(day, run_id)])


def extract_profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """A profile of every column of each nightly extract, and of all extracts up to it.

    The totals are merged from the stored profiles; no extract is read twice.
    """
    versions = all_versions(spark, source_dir)
    runs = with_marks(versions, NIGHTLY_RUNS)
    extracts = nightly_extracts(versions, runs)
    columns = [c for c in extracts.columns if c != RUN_ID]
    stored = fresh_folder(spark, "extract_profiles")
    profile_sketches(extracts, columns, RUN_ID).write.partitionBy(RUN_ID).parquet(stored)
    # One row for each run and column, also for runs that extracted nothing.
    expected = spark.createDataFrame([(r.run_id, r.at.date(), c) for r in runs for c in columns], f"{RUN_ID} long, run_date date, column_name string")
    schema = f"column_name string, rows long, nulls long, sketch binary, {RUN_ID} long"
    profiles = expected.join(spark.read.schema(schema).parquet(stored), [RUN_ID, "column_name"], "left")
    return merged_profiles(profiles, "run_date")


# The same results as DuckDB SQL, for the tests.

_VERSIONS = """
shown AS (
  SELECT *, NULL::TIMESTAMP AS arrived_at FROM transactions
  UNION ALL BY NAME SELECT * FROM transaction_changes
),
po AS (SELECT * FROM shown WHERE transaction_type = 'Purchase Order')"""

_NIGHTLY = f"""{_VERSIONS},
runs AS (SELECT n AS run_id, TIMESTAMP '2016-01-01' + (n - 1) * INTERVAL 1 DAY AS seen FROM range(1, 33) t(n)),
tops AS (
  SELECT run_id, seen, (SELECT max(date_last_modified) FROM po WHERE arrived_at IS NULL OR arrived_at <= r.seen) AS top
  FROM runs r
),
marked AS (
  SELECT run_id, seen, coalesce(lag(top) OVER (ORDER BY run_id), TIMESTAMP '1900-01-01') AS mark FROM tops
),
extracted AS (
  SELECT po.*, m.run_id FROM po JOIN marked m
    ON (po.arrived_at IS NULL OR po.arrived_at <= m.seen) AND po.date_last_modified >= m.mark
),
newest AS (
  SELECT * FROM po QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY date_last_modified DESC NULLS LAST, status DESC) = 1
),
loaded AS (
  SELECT transaction_id, date_last_modified, status FROM extracted QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY date_last_modified DESC, status DESC) = 1
),
missed AS (
  SELECT n.transaction_id, CASE WHEN l.transaction_id IS NULL THEN 'missing' ELSE 'outdated' END AS finding,
         n.date_last_modified AS source_modified, n.status AS source_status,
         l.date_last_modified AS warehouse_modified, l.status AS warehouse_status
  FROM newest n LEFT JOIN loaded l ON l.transaction_id = n.transaction_id
  WHERE l.transaction_id IS NULL OR n.date_last_modified IS DISTINCT FROM l.date_last_modified OR n.status <> l.status
)"""

APPROVAL_CHAIN_SQL = """
WITH RECURSIVE cur AS (
  SELECT * FROM transactions WHERE transaction_type = 'Purchase Order'
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY date_last_modified DESC NULLS LAST, status DESC) = 1
),
chain(creator, node, steps) AS (
  SELECT DISTINCT created_by_id, created_by_id, 0 FROM cur
  UNION ALL
  SELECT c.creator, e.supervisor_id, c.steps + 1 FROM chain c JOIN employees e ON e.employee_id = c.node
  WHERE e.supervisor_id IS NOT NULL AND c.steps < (SELECT count(*) FROM employees)
),
nearest AS (SELECT creator, node, min(steps) AS steps FROM chain GROUP BY creator, node)
SELECT c.transaction_id, c.created_by_id, c.po_approver_id, n.steps::INTEGER AS levels_above, c.total_amount
FROM cur c LEFT JOIN nearest n ON n.creator = c.created_by_id AND n.node = c.po_approver_id
WHERE c.po_approver_id IS NOT NULL
"""

STATUS_TIMELINE_SQL = f"""
WITH {_VERSIONS},
v AS (
  SELECT transaction_id, date_last_modified AS t, max(status) AS status
  FROM po WHERE date_last_modified IS NOT NULL GROUP BY ALL
),
flagged AS (
  SELECT *, (status IS DISTINCT FROM lag(status) OVER w)::INTEGER AS new FROM v WINDOW w AS (PARTITION BY transaction_id ORDER BY t)
),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY transaction_id ORDER BY t) AS stretch FROM flagged),
stretches AS (
  SELECT transaction_id, status, min(t) AS valid_from, count(*) AS versions FROM numbered GROUP BY transaction_id, stretch, status
),
ended AS (SELECT *, lead(valid_from) OVER (PARTITION BY transaction_id ORDER BY valid_from) AS valid_to FROM stretches)
SELECT transaction_id, status, valid_from, valid_to, date_diff('second', valid_from, valid_to)::BIGINT AS seconds, versions FROM ended
"""

MONTH_END_ORDER_BOOK_SQL = f"""
WITH {_VERSIONS},
dated AS (SELECT * FROM po WHERE date_last_modified IS NOT NULL),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(date_last_modified)), date_trunc('month', max(date_last_modified)), INTERVAL 1 MONTH)) AS month
  FROM dated
),
standing AS (
  SELECT m.month, d.transaction_id, d.status, d.currency_id, d.total_amount
  FROM months m JOIN dated d ON d.date_last_modified < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, d.transaction_id ORDER BY d.date_last_modified DESC, d.status DESC) = 1
)
SELECT month::DATE AS month, status, currency_id, count(*) AS orders, sum(total_amount)::DECIMAL(38,2) AS total_amount
FROM standing GROUP BY month, status, currency_id
"""

SOURCE_RECONCILIATION_SQL = f"WITH {_NIGHTLY} SELECT * FROM missed"

REPAIR_LOAD_SQL = f"WITH {_NIGHTLY} " + entities.PURCHASE_ORDERS_EXTRACT_SQL.replace("1::BIGINT AS RunID", "33::BIGINT AS RunID").split("FROM transactions")[0] + (
    "FROM newest WHERE transaction_id IN (SELECT transaction_id FROM missed)"
)

#: Exact counts; the job's distinct counts are within 5% of them.
PROFILE_HISTORY_SQL = f"""
WITH {_NIGHTLY},
cells AS (
  UNPIVOT (SELECT run_id, COLUMNS(* EXCLUDE (run_id, arrived_at))::VARCHAR FROM extracted) ON COLUMNS(* EXCLUDE run_id) INTO NAME column_name VALUE v
)
SELECT r.seen::DATE AS run_date, c.column_name, count(DISTINCT v) FILTER (c.run_id = r.run_id) AS distinct_exact,
       count(DISTINCT v) AS distinct_so_far_exact
FROM runs r JOIN cells c ON c.run_id <= r.run_id GROUP BY ALL
"""
