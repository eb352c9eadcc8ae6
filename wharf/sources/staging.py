"""Staging tables that are replaced as a whole, and typed tables built by DDL.

**Replaced tables.**  A staging table holds exactly the current extract.
Parquet folders cannot be replaced in place without a window in which
readers see a partial table, so each replacement writes a new folder of its
own and, only after Spark's job commit succeeded, records the folder's name in
``_committed/``.  What a failed write leaves behind is never read and is in no
later write's way.  Readers open the highest committed version.  The first
version fixes the table's definition (column names, order and types);
later versions are cast to it and must carry the same columns.

**Typed tables.**  Hierarchy tables are defined by DDL with ``varchar(n)``
text, which Spark enforces on insert.  Recreating a table drops the
definition and creates it over a new folder, so nothing is deleted, and
inserts may name only some columns; the others are NULL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_committed"
VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _committed(spark: SparkSession, table_path: str) -> list[str]:
    """Folder names of the committed versions, in order."""
    jvm, p, fs = _fs(spark, f"{table_path}/{COMMITS}")
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return sorted(name for name in names if name.startswith(VERSION_PREFIX))


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    return [int(name[len(VERSION_PREFIX):].partition("-")[0]) for name in _committed(spark, table_path)]


def table_definition(spark: SparkSession, table_path: str) -> T.StructType | None:
    folders = _committed(spark, table_path)
    if not folders:
        return None
    return spark.read.parquet(f"{table_path}/{folders[0]}").schema


def replace_table(
    spark: SparkSession, df: DataFrame, table_path: str, schema: T.StructType | None = None
) -> int:
    """Replace the table's rows with ``df``; returns the new version number.

    Until the commit record is written, readers keep seeing the previous
    version.  A failed write leaves no commit record, so the table is
    unchanged.
    """
    definition = table_definition(spark, table_path) or schema
    if definition is not None:
        names = [f.name for f in definition.fields]
        if set(names) != set(df.columns) or len(names) != len(df.columns):
            raise ValueError(
                f"columns {df.columns} do not match the table definition {names} of {table_path}"
            )
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in definition.fields])
    versions = committed_versions(spark, table_path)
    version = (versions[-1] + 1) if versions else 1
    folder = f"{VERSION_PREFIX}{version:09d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{table_path}/{folder}")
    jvm, marker, fs = _fs(spark, f"{table_path}/{COMMITS}/{folder}")
    fs.create(marker, False).close()
    return version


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of the latest committed version."""
    folders = _committed(spark, table_path)
    if not folders:
        raise FileNotFoundError(f"no committed version of {table_path}")
    return spark.read.parquet(f"{table_path}/{folders[-1]}")


def read_table_or_empty(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    if committed_versions(spark, table_path):
        return read_table(spark, table_path)
    return spark.createDataFrame([], schema)


def recreate_table(spark: SparkSession, name: str, columns_ddl: str, location: str) -> str:
    """Drop ``name`` if defined and create it, empty, over a new folder."""
    folder = f"{location.rstrip('/')}/{uuid.uuid4().hex}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns_ddl}) USING parquet LOCATION '{folder}'")
    return folder


def insert_columns(spark: SparkSession, name: str, df: DataFrame, columns: list[str]) -> None:
    """``INSERT INTO name (columns) SELECT columns``; unnamed columns become NULL.

    Values longer than a ``varchar(n)`` column fail the insert.
    """
    view = f"_insert_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    try:
        cols = ", ".join(f"`{c}`" for c in columns)
        spark.sql(f"INSERT INTO {name} ({cols}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
