"""Runnable sink jobs: quoted and compressed extracts, typed tables, constants.

Each writes under a fresh folder of the shared root and returns what it
reads back, so the round trip itself is what a caller sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.render import ntz_text
from wharf.operators.columns import insert_constant_columns as insert_constants
from wharf.plans import entities
from wharf.session import fresh_folder
from wharf.sources import csv, staging
from wharf.sources.tables import Sources, read_source


def vendor_text(vendors: DataFrame) -> DataFrame:
    """Vendor columns rendered as extract text: ids as digits, amounts with two places."""
    return vendors.select(
        F.col("vendor_id").cast("string").alias("vendor_id"),
        "name",
        "companyname",
        "email",
        "billaddress",
        F.col("creditlimit").cast("decimal(18,2)").cast("string").alias("creditlimit"),
        ntz_text(F.col("date_last_modified")).alias("date_last_modified"),
    )


def quoted_csv_write(spark: SparkSession, source_dir: str, delimiter: str = ",") -> DataFrame:
    """Write vendors as quoted CSV (header in every part) and read them back losslessly."""
    out = fresh_folder(spark, "quoted_csv_write")
    csv.write_quoted_csv(vendor_text(read_source(spark, source_dir, "vendor_master")), out, delimiter, min_parts=2)
    return csv.read_quoted_csv(spark, out, delimiter=delimiter)


def gzip_extract(spark: SparkSession, source_dir: str, run_id: int = 1, parts: int = 4) -> DataFrame:
    """The currencies extract as gzip-compressed quoted CSV in several parts, read back."""
    out = fresh_folder(spark, "gzip_extract")
    extract = entities.currencies(Sources(spark, source_dir), run_id)
    csv.write_quoted_csv(extract, out, compression="gzip", min_parts=parts)
    return csv.read_quoted_csv(spark, out, schema=extract.schema)


EMPLOYEE_LEVEL_TABLE = "employee_levels"
EMPLOYEE_LEVEL_DDL = (
    "employee_id BIGINT, employee_name VARCHAR(500), employee_job_title VARCHAR(500), "
    "supervisor_id BIGINT, supervisor_name VARCHAR(500), supervisor_job_title VARCHAR(500), level INT"
)


def recreate_and_insert(spark: SparkSession, source_dir: str, table: str = EMPLOYEE_LEVEL_TABLE) -> DataFrame:
    """Recreate the typed employee level table and insert the top employees only.

    The insert names three columns; the others are NULL.  Names longer than
    500 characters fail the insert.
    """
    recreate_table_location = fresh_folder(spark, "recreate_and_insert")
    staging.recreate_table(spark, table, EMPLOYEE_LEVEL_DDL, recreate_table_location)
    roots = read_source(spark, source_dir, "employees").where(F.col("supervisor_id").isNull())
    rows = roots.select("employee_id", F.col("name").alias("employee_name"), F.lit(0).alias("level"))
    staging.insert_columns(spark, table, rows, ["employee_id", "employee_name", "level"])
    return spark.table(table)


def insert_constant_columns(
    spark: SparkSession, source_dir: str, source: str = "ERP", batch: str = "1"
) -> DataFrame:
    """The ERP lists with ``source`` inserted second and ``batch`` appended."""
    lists = read_source(spark, source_dir, "custom_lists")
    return insert_constants(lists, at=[(1, "source", source)], append=[("batch", batch)])


VENDOR_TEXT_SQL = """
SELECT CAST(vendor_id AS VARCHAR) AS vendor_id, name, companyname, email, billaddress,
       CAST(creditlimit AS VARCHAR) AS creditlimit,
       strftime(date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified
FROM vendor_master
"""

TOP_EMPLOYEE_LEVELS_SQL = """
SELECT employee_id, name AS employee_name, NULL::VARCHAR AS employee_job_title,
       NULL::BIGINT AS supervisor_id, NULL::VARCHAR AS supervisor_name,
       NULL::VARCHAR AS supervisor_job_title, 0::INTEGER AS level
FROM employees WHERE supervisor_id IS NULL
"""

LISTS_WITH_CONSTANTS_SQL = """
SELECT list_name, 'ERP' AS source, entry_id, code, name, item_id, is_inactive, date_last_modified,
       '1' AS batch
FROM custom_lists
"""
