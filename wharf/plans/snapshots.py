"""Runnable dimension and fact loads over a folder of source tables.

Each job takes ``(spark, source_dir)`` plus its parameters, loads one
entity into a fresh warehouse folder under the shared root (landing
partition, manifest record, staging version, run log, marks) and returns
the staging table as it stands after the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wharf.operators.audit import REPROCESS
from wharf.operators.columns import FULL_LOAD_MARK
from wharf.plans import entities
from wharf.plans.loads import RunLog, Warehouse, load_dimension, load_entity, load_fact
from wharf.session import fresh_folder
from wharf.sources import staging
from wharf.sources.tables import Sources

DEFAULT_RUN_ID = 1


def new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(fresh_folder(spark, name))


def staged_rows(spark: SparkSession, wh: Warehouse, entity: str, like: DataFrame) -> DataFrame:
    """The staging table of ``entity``; an empty frame shaped like ``like`` if never loaded."""
    return staging.read_table_or_empty(spark, wh.staging(entity), like.schema)


def snapshot(
    spark: SparkSession, source_dir: str, entity: str, run_id: int = DEFAULT_RUN_ID, mark=None, **params
) -> DataFrame:
    wh = new_warehouse(spark, entity.lower())
    src = Sources(spark, source_dir)
    load_dimension(spark, wh, src, entity, run_id, mark, **params)
    return staging.read_table(spark, wh.staging(entity))


def dim_currencies_load(spark: SparkSession, source_dir: str, run_id: int = DEFAULT_RUN_ID, mark=None) -> DataFrame:
    """Currencies snapshot: every currency modified at or after the mark."""
    return snapshot(spark, source_dir, "CURRENCIES", run_id, mark)


def dim_payment_terms_load(spark: SparkSession, source_dir: str, run_id: int = DEFAULT_RUN_ID, mark=None) -> DataFrame:
    """Payment terms snapshot, with the strict bound: rows at the mark are left out."""
    return snapshot(spark, source_dir, "PAYMENT_TERMS", run_id, mark)


def dim_subsidiaries_load(spark: SparkSession, source_dir: str, run_id: int = DEFAULT_RUN_ID, mark=None) -> DataFrame:
    """Subsidiaries snapshot with the base currency name; line breaks kept."""
    return snapshot(spark, source_dir, "SUBSIDIARIES", run_id, mark)


def dim_classes_load(
    spark: SparkSession, source_dir: str, run_id: int = DEFAULT_RUN_ID, mark: str = "1900-01-01 00:00:00"
) -> DataFrame:
    """Classes snapshot; the mark is given as text in the extract's time format."""
    return snapshot(spark, source_dir, "CLASSES", run_id, mark)


def dim_vendors_load(spark: SparkSession, source_dir: str, run_id: int = DEFAULT_RUN_ID, mark=None) -> DataFrame:
    """Vendors snapshot with currency, subsidiary, line of business and type names."""
    return snapshot(spark, source_dir, "VENDORS", run_id, mark)


def dim_employees_load(spark: SparkSession, source_dir: str, run_id: int = DEFAULT_RUN_ID, mark=None) -> DataFrame:
    """Employees snapshot with required subsidiary and optional lookups."""
    return snapshot(spark, source_dir, "EMPLOYEES", run_id, mark)


def dim_items_load(
    spark: SparkSession,
    source_dir: str,
    run_id: int = DEFAULT_RUN_ID,
    mark=None,
    subsidiary_name: str = entities.DEFAULT_SUBSIDIARY,
) -> DataFrame:
    """Items of one named subsidiary, without tax items, with 19 lookup labels."""
    return snapshot(spark, source_dir, "ITEMS", run_id, mark, subsidiary_name=subsidiary_name)


def dim_locations_load(spark: SparkSession, source_dir: str, run_id: int = DEFAULT_RUN_ID, mark=None) -> DataFrame:
    """Locations snapshot: all columns, cleansed and rendered like other dimensions."""
    return snapshot(spark, source_dir, "LOCATIONS", run_id, mark)


def dim_tax_items_load(spark: SparkSession, source_dir: str, run_id: int = DEFAULT_RUN_ID, mark=None) -> DataFrame:
    """Tax items snapshot: the tax-item entries of the ERP lists."""
    return snapshot(spark, source_dir, "TAX_ITEMS", run_id, mark)


def po_fact_incremental_load(
    spark: SparkSession, source_dir: str, run_id: int = DEFAULT_RUN_ID, mark=None
) -> DataFrame:
    """Incremental purchase-order load from the committed mark (or ``mark``).

    Lands the extract, replaces staging, commits the next mark after the
    load and returns what staging holds afterwards.
    """
    wh = new_warehouse(spark, "po_fact_incremental_load")
    src = Sources(spark, source_dir)
    load_fact(spark, wh, src, run_id, mark=mark)
    return staged_rows(spark, wh, "PURCHASE_ORDERS", entities.purchase_orders(src, run_id, mark))


def po_fact_full_load(spark: SparkSession, source_dir: str, run_id: int = DEFAULT_RUN_ID) -> DataFrame:
    """First load of the fact into empty staging: every purchase order ever modified."""
    wh = new_warehouse(spark, "po_fact_full_load")
    src = Sources(spark, source_dir)
    load_fact(spark, wh, src, run_id, mark=FULL_LOAD_MARK)
    return staged_rows(spark, wh, "PURCHASE_ORDERS", entities.purchase_orders(src, run_id, FULL_LOAD_MARK))


def reprocess_fact(
    spark: SparkSession,
    wh: Warehouse,
    src: Sources,
    run_id: int,
    mark,
    entity: str = "PURCHASE_ORDERS",
    today: dt.date | None = None,
) -> DataFrame:
    """Redo a fact under an earlier run id from the current source and ``mark``.

    The run's landing partition is overwritten in place (under the load
    date it was first landed with), staging is reloaded from it and the
    run is logged in ``Re-Process`` mode.  Marks are not moved: a
    re-process repeats an old run, it does not advance the increment.
    """
    log = RunLog(spark, wh.log, run_id, run_mode=REPROCESS)
    extract = entities.FACTS[entity](src, run_id, mark)
    load_entity(spark, wh, entity, extract, run_id, today or dt.date.today(), log)
    return staged_rows(spark, wh, entity, extract)


def po_fact_reprocess(
    spark: SparkSession, source_dir: str, run_id: int = DEFAULT_RUN_ID, mark=FULL_LOAD_MARK
) -> DataFrame:
    """Land run ``run_id`` normally, then re-process it with ``mark``."""
    wh = new_warehouse(spark, "po_fact_reprocess")
    src = Sources(spark, source_dir)
    load_fact(spark, wh, src, run_id, mark=FULL_LOAD_MARK)
    return reprocess_fact(spark, wh, src, run_id, mark)
