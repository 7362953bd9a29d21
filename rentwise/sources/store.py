"""Saving and restoring the whole state: four tables plus their last issued ids.

A state root holds version folders and a commit log ``_commits``, an append-only Parquet
table with one row per committed version: the folders of each table and each table's
last issued id.  A job writes the tables it changed into a new version folder and then
appends one commit row; only then does the version become current.  A job that fails
before its commit leaves the previous version current, so the tables it changes move
together or not at all.  Tables a job did not change keep their folders and are not
copied, and an insert writes only its new rows as one more folder of the table.

A state root has one writer at a time (the jobs of one pipeline); readers may run at any
time and always see a committed version.
"""

from __future__ import annotations

import os
import uuid
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.schema import SPECS, TABLE_ORDER, Db

COMMIT_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("version", T.StringType()), T.StructField("tag", T.StringType())]
    + [T.StructField(f"{t}_paths", T.ArrayType(T.StringType())) for t in TABLE_ORDER]
    + [T.StructField(f"{t}_last_id", T.LongType()) for t in TABLE_ORDER]
    + [T.StructField("records", T.ArrayType(T.StringType()))]
)


def workspace(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for job output under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    a session without one is a configuration error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not base and context is not None:
        base = context.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return os.path.join(base, "rentwise", f"{purpose}-{uuid.uuid4().hex}")


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none (a remote session)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def last_commit(spark: SparkSession, root: str) -> Optional[dict]:
    """The newest commit row under ``root``, or None when nothing was committed."""
    log = os.path.join(root, "_commits")
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).parquet(log).orderBy(F.desc("seq")).limit(1).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return rows[0].asDict() if rows else None


def read_record(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All rows of side table ``name`` that the committed versions under ``root`` have added.

    A job keeps there what it must know again after a restart, such as the deliveries it has
    applied.  Rows of a version become visible with its commit, together with its tables.
    """
    if last_commit(spark, root) is None:
        return spark.createDataFrame([], schema)
    log = spark.read.schema(COMMIT_SCHEMA).parquet(os.path.join(root, "_commits"))
    versions = [r[0] for r in log.where(F.array_contains("records", name)).select("version").collect()]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(root, v, "_records", name) for v in versions])


def _typed(df: DataFrame, name: str) -> DataFrame:
    spec = SPECS[name]
    return df.select([F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


def read_version_table(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    """A stored table: the union of its folders, read with the declared schema."""
    return spark.read.schema(SPECS[name].struct).parquet(*paths)


class Transaction:
    """Writes the changed tables of one job into a new version folder, then commits them.

    ``write`` may be called table by table (parents first), and the written table read
    back with ``read`` to cut the plan's lineage before children are checked against it.
    Extra outputs, such as quarantined requests, go beside the tables with ``write_output``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        previous = last_commit(spark, root)
        self.seq = (previous["seq"] + 1) if previous else 1
        self.version = f"v{self.seq:06d}-{uuid.uuid4().hex[:8]}"
        self.folder = os.path.join(root, self.version)
        self.paths: dict[str, list[str]] = {}
        self.records: list[str] = []
        self._writes = 0

    def _new_folder(self, name: str, df: DataFrame) -> str:
        self._writes += 1
        path = os.path.join(self.folder, f"{name}-{self._writes:03d}")
        _typed(df, name).write.mode("errorifexists").parquet(path)
        return path

    def write(self, name: str, df: DataFrame) -> list[str]:
        """Writes the whole of ``name``; writing it again in the same transaction supersedes the earlier copy."""
        self.paths[name] = [self._new_folder(name, df)]
        return self.paths[name]

    def append(self, name: str, rows: DataFrame, stored: list[str]) -> list[str]:
        """Writes only ``rows`` as a new folder of ``name``, on top of its ``stored`` folders."""
        self.paths[name] = list(stored) + [self._new_folder(name, rows)]
        return self.paths[name]

    def save_table(self, db: Db, name: str) -> DataFrame:
        """Writes table ``name`` of ``db`` (only its appended rows when it is stored) and reads it back."""
        if db.appended.get(name) is not None and db.sources.get(name):
            self.append(name, db.appended[name], db.sources[name])
        else:
            self.write(name, db.table(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return read_version_table(self.spark, self.paths[name], name)

    def write_output(self, name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(self.folder, "_outputs", name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def add_record(self, name: str, rows: DataFrame) -> DataFrame:
        """Adds ``rows`` to side table ``name`` with this version's commit (see :func:`read_record`); reads them back."""
        path = os.path.join(self.folder, "_records", name)
        rows.write.mode("append").parquet(path)
        if name not in self.records:
            self.records.append(name)
        return self.spark.read.schema(rows.schema).parquet(path)

    def commit(self, db: Db, tag: Optional[str] = None, resolve_ids: bool = False) -> Db:
        """Makes the written tables current together with ``db``'s other tables and last ids.

        Every table of ``db`` must either have been written here or come from a known
        location (``db.sources``).  ``tag`` labels the version, for instance with the
        micro-batch that produced it.  Last ids that are not known are stored as NULL,
        meaning "the table's largest id", unless ``resolve_ids`` computes them now.
        """
        paths = {}
        for name in TABLE_ORDER:
            if name not in self.paths and not (db.sources.get(name) and db.appended.get(name) is None):
                self.save_table(db, name)
            paths[name] = self.paths.get(name) or list(db.sources[name])
        if resolve_ids:
            last_ids = {name: db.last_id(name) for name in TABLE_ORDER}
        else:
            last_ids = {name: db.last_ids.get(name) for name in TABLE_ORDER}
        row = [self.seq, self.version, tag] + [paths[t] for t in TABLE_ORDER] + [last_ids[t] for t in TABLE_ORDER]
        row.append(self.records)
        commit = self.spark.createDataFrame([tuple(row)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "_commits"))
        return restore(self.spark, self.root)


def save(db: Db, root: str) -> Db:
    """Writes all four tables and their last ids as a new committed version under ``root``."""
    tx = Transaction(db.users.sparkSession, root)
    for name in TABLE_ORDER:
        tx.write(name, db.table(name))
    return tx.commit(db, resolve_ids=True)


def restore(spark: SparkSession, root: str) -> Db:
    """The newest committed state under ``root``."""
    current = last_commit(spark, root)
    if current is None:
        raise FileNotFoundError(f"no committed state under {root}")
    tables = {name: read_version_table(spark, list(current[f"{name}_paths"]), name) for name in TABLE_ORDER}
    last_ids = {name: current[f"{name}_last_id"] for name in TABLE_ORDER}
    sources = {name: list(current[f"{name}_paths"]) for name in TABLE_ORDER}
    return Db(**tables, last_ids=last_ids, sources=sources)
