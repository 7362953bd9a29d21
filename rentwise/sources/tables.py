"""Reading, creating and registering the service's tables.

Tables are Parquet files, one per table, read with their declared schema so that a
missing column (such as ``booking_count`` before it was added) reads as NULL instead of
being inferred.
"""

from __future__ import annotations

import datetime as _dt
import os
from typing import Iterable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rentwise.schema import REQUEST_SCHEMAS, SPECS, TABLE_ORDER, Db


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table with its declared schema."""
    return spark.read.schema(SPECS[name].struct).parquet(table_path(tables_dir, name))


def read_requests(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw request batch (``user_requests``, ``booking_requests``, ...) with its declared schema."""
    return spark.read.schema(REQUEST_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def load(spark: SparkSession, tables_dir: str, last_ids: Optional[dict] = None) -> Db:
    """The four stored tables as a ``Db``; last ids default to each table's largest id."""
    tables = {name: read_table(spark, tables_dir, name) for name in TABLE_ORDER}
    sources = {name: [table_path(tables_dir, name)] for name in TABLE_ORDER}
    return Db(**tables, last_ids=dict(last_ids or {}), sources=sources)


def from_rows(spark: SparkSession, table: str, rows: Iterable, with_ord: bool = False, as_text: bool = False) -> DataFrame:
    """A relation made from literal rows, typed as ``table`` (VALUES (..), (..)).

    ``rows`` are dicts keyed by column name; absent columns are NULL.  With ``with_ord``
    the rows also carry ``ord``, their position in the list, so that they can be written
    in that order.  With ``as_text`` all values are text, as in a script; an insert casts them.
    """
    spec = SPECS[table]
    rows = list(rows)
    names = [n for n in spec.column_names if any(n in r for r in rows)] or spec.column_names
    struct_fields = [f for f in spec.struct.fields if f.name in names]
    if as_text:
        struct_fields = [T.StructField(f.name, T.StringType()) for f in struct_fields]
    fields = ([T.StructField("ord", T.LongType())] if with_ord else []) + struct_fields
    data = []
    for i, r in enumerate(rows, start=1):
        values = [r.get(n) for n in names]
        data.append(tuple(([i] if with_ord else []) + values))
    return spark.createDataFrame(data, T.StructType(fields))


def empty_db(spark: SparkSession) -> Db:
    """Four empty typed tables whose ids start at 1."""
    tables = {name: spark.createDataFrame([], SPECS[name].struct) for name in TABLE_ORDER}
    return Db(**tables, last_ids={name: 0 for name in TABLE_ORDER})


def create_tables(spark: SparkSession, database: str, location: str) -> Db:
    """Creates ``database`` and its four empty typed Parquet tables under ``location``.

    The database and its tables live at ``location`` (external Parquet tables), so their data
    is where the caller says, not in a machine-local warehouse folder.  ``location`` must be a
    new folder.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name in TABLE_ORDER:
        path = os.path.join(location, name)
        spark.createDataFrame([], SPECS[name].struct).write.mode("errorifexists").parquet(path)
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet", schema=SPECS[name].struct)
    return Db(**{n: spark.table(f"{database}.{n}") for n in TABLE_ORDER}, last_ids={n: 0 for n in TABLE_ORDER})


def register_tables(db: Db) -> None:
    """Registers the four tables as temporary views under their own names.

    Views and SQL functions defined by name over them read whatever is registered at the
    time they are queried, so re-registering after a write keeps them current.
    """
    for name in TABLE_ORDER:
        db.table(name).createOrReplaceTempView(name)


def job_time() -> _dt.datetime:
    """The job's start time as a wall-clock timestamp without time zone, truncated to microseconds."""
    return _dt.datetime.now().replace(tzinfo=None)
