"""Declared constraints as validation jobs.

Spark's Parquet tables do not enforce primary keys, unique keys, checks, foreign keys or
NOT NULL, so each constraint is a job that returns the violating rows.  The same
functions gate writes and audit whole tables.

Duplicates are found with an aggregate on the key (partial aggregation first, so a hot
key is combined map-side) and a semi join back to the holders; existence is tested with
semi/anti joins whose sides Spark may broadcast when adaptive execution measures them
small, and whose skewed partitions it splits otherwise.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.functions.columns import too_long
from rentwise.schema import SPECS, Db, ForeignKey


def key_set(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Distinct non-null values of ``key`` (optionally renamed), for existence tests."""
    out = df.select(F.col(key).alias(alias or key)).where(F.col(alias or key).isNotNull())
    return out.distinct()


def lookup_keys(parent: DataFrame, key: str, rows: DataFrame, col: str) -> DataFrame:
    """Distinct ``parent[key]`` values that ``rows[col]`` can match, for existence tests.

    For a batch the parent keys are first narrowed to the values the batch mentions (a semi
    join, broadcast by adaptive execution when the batch is small), so a small batch never
    shuffles a whole parent table.
    """
    wanted = rows.select(F.col(col).alias(key)).where(F.col(key).isNotNull()).distinct()
    return parent.select(key).where(F.col(key).isNotNull()).join(wanted, key, "left_semi").distinct()


BROADCAST_ROWS = 1_000_000


def only_named(db: Db, rows: DataFrame, references: dict[str, str]) -> Db:
    """``db`` with the given tables cut down to the keys that a small batch names.

    ``references`` maps a table to the column of ``rows`` that names it, compared with the
    table's column of that name or else with its key.  The batch is counted first: up to a
    million rows, its keys go to every task, so that no stored table is shuffled; a larger
    batch is left to adaptive execution.
    """
    few = rows.count() <= BROADCAST_ROWS
    tables = {}
    for table, column in references.items():
        key = column if column in SPECS[table].column_names else SPECS[table].key
        keys = rows.select(F.col(column).alias(key)).where(F.col(key).isNotNull()).distinct()
        tables[table] = db.table(table).join(F.broadcast(keys) if few else keys, key, "left_semi").select(db.table(table).columns)
    return db.with_tables(**tables)


def with_match_flag(rows: DataFrame, col: str, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Adds boolean ``flag``: ``rows[col]`` is non-null and found in ``keys[key]``.

    ``keys`` must hold distinct values (see :func:`key_set`); a left outer join then keeps
    the row count, and adaptive execution can split a hot key on the ``rows`` side.
    """
    marked = keys.select(F.col(key).alias("_match_key"), F.lit(True).alias(flag))
    joined = rows.join(marked, rows[col] == marked["_match_key"], "left").drop("_match_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def null_violations(df: DataFrame, cols: Iterable[str], row_key: str) -> DataFrame:
    """One row (row_key, column_name) per NULL in a required column, in a single projection."""
    cols = list(cols)
    flagged = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return (
        df.select(F.col(row_key), F.explode(flagged).alias("column_name"))
        .where(F.col("column_name").isNotNull())
    )


def duplicate_holders(df: DataFrame, col: str) -> DataFrame:
    """Rows whose non-null ``col`` value is held by more than one row (every holder is returned)."""
    dup_keys = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("_holders"))
        .where(F.col("_holders") > 1)
        .select(col)
    )
    return df.join(dup_keys, col, "left_semi")


TASK_ROWS = 1_000_000


def dealt_by(df: DataFrame, col: str, rows: int) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by ``col`` into parts of up to a million rows.

    Adaptive execution merges parts by their packed size, in which keys are very small, so
    that a task's aggregates and sorts would need more memory with every row of the table.
    Its merging is kept for tables that are small anyway.
    """
    if rows <= TASK_ROWS:
        return df
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))
    return df.repartition(parts, col)


def missing_parents(rows: DataFrame, col: str, parent: DataFrame, key: str, size: int, unique: bool) -> DataFrame:
    """Distinct non-null values of ``rows[col]`` that ``parent[key]`` lacks, for a load of ``size`` rows.

    Values of a column that may repeat them very often are made distinct before they are dealt.
    """
    named = rows.select(col).where(F.col(col).isNotNull())
    size = max(size, parent.count())
    named = dealt_by(named if unique else named.distinct(), col, size)
    return orphans(named, col, dealt_by(parent.select(key), key, size), key).distinct()


def sent_if_few(keys: DataFrame, size: int) -> DataFrame:
    """``keys`` that break a rule in a load of ``size`` rows, ready to be joined to these rows.

    A load has few of them as a rule.  They are found first, and up to a million go to every
    task, so that the rows themselves are neither shuffled nor sorted.  Loads of up to 100,000
    rows are left to adaptive execution, which saves them the extra jobs.
    """
    if size <= TASK_ROWS // 10:
        return keys
    keys = keys.checkpoint(eager=True)
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row, with ``error_code``."""
    nulls = df.where(F.col(key).isNull()).withColumn("error_code", F.lit("not_null_violation"))
    dups = duplicate_holders(df, key).withColumn("error_code", F.lit("unique_violation"))
    return nulls.unionByName(dups)


def unique_violations(rows: DataFrame, stored: DataFrame, col: str, order_col: str = "ord") -> DataFrame:
    """Incoming rows whose non-null ``col`` is already stored or held by an earlier incoming row.

    Returns ``rows`` plus ``conflict``: ``stored`` or ``batch``.  The first incoming row of a
    value (lowest ``order_col``) is a ``batch`` conflict only if it collides with a stored row.
    """
    present = rows.where(F.col(col).isNotNull())
    stored_keys = lookup_keys(stored, col, present, col)
    flagged = with_match_flag(present, col, stored_keys, col, "_in_stored")
    first = present.groupBy(col).agg(F.min(order_col).alias("_first_ord"))
    flagged = flagged.join(first, col, "left")
    conflict = (
        F.when(F.col("_in_stored"), F.lit("stored"))
        .when(F.col(order_col) > F.col("_first_ord"), F.lit("batch"))
    )
    return (
        flagged.withColumn("conflict", conflict)
        .where(F.col("conflict").isNotNull())
        .drop("_in_stored", "_first_ord")
    )


def orphans(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null ``col`` has no parent row with that ``key``; a NULL passes."""
    return child.where(F.col(col).isNotNull()).join(
        parent.select(F.col(key).alias("_parent_key")), F.col(col) == F.col("_parent_key"), "left_anti"
    )


def range_violations(df: DataFrame, col: str, low: int, high: int) -> DataFrame:
    """Rows whose non-null ``col`` lies outside ``low`` to ``high``; NULL passes."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).between(low, high))


def length_violations(df: DataFrame, limits: dict[str, int], row_key: str) -> DataFrame:
    """One row (row_key, column_name, length) per text longer than its limit after cutting trailing spaces."""
    cols = list(limits)
    flagged = F.array(*[
        F.when(too_long(c, limits[c]), F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length")))
        for c in cols
    ])
    return (
        df.select(F.col(row_key), F.explode(flagged).alias("_v"))
        .where(F.col("_v").isNotNull())
        .select(row_key, "_v.column_name", "_v.length")
    )


def decimal_violations(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows with a value that does not fit decimal(10,2) once rounded to cents."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | (F.col(c).isNotNull() & F.col(c).try_cast("decimal(10,2)").isNull())
    return df.where(cond)


def row_violations(df: DataFrame, table: str) -> DataFrame:
    """Violations that a row shows by itself (missing, out of range or too long values), in one pass.

    One row (row_id, column_name, error_code) per violated column and rule.
    """
    spec = SPECS[table]
    checks = [(c, "not_null_violation", F.col(c).isNull()) for c in spec.required]
    checks += [(c, "check_violation", ~F.col(c).between(low, high)) for c, low, high in spec.range_checks]
    checks += [(c, "value_too_long", too_long(c, limit)) for c, limit in spec.length_limits.items()]
    found = [F.when(failed, F.struct(F.lit(c).alias("column_name"), F.lit(code).alias("error_code"))) for c, code, failed in checks]
    listed = df.select(F.col(spec.key).alias("row_id"), F.explode(F.array_compact(F.array(*found))).alias("found"))
    return listed.select("row_id", "found.*")


def audit(db: Db) -> DataFrame:
    """Every violation of a declared constraint in the four tables.

    One row per (table_name, row_id, column_name, error_code); ``row_id`` is the row's own id.
    """
    out = None
    sizes = {name: db.table(name).count() for name in SPECS}

    def parent_keys(fk: ForeignKey, unique: bool) -> DataFrame:
        # Columns that may repeat a key very often are left to adaptive execution, which splits them.
        keys = db.table(fk.parent).select(fk.parent_key)
        return dealt_by(keys, fk.parent_key, sizes[fk.parent]) if unique else keys

    for name, spec in SPECS.items():
        df = db.table(name)
        parts = [row_violations(df, name)]
        keys = {c: df.select(*dict.fromkeys((spec.key, c))).where(F.col(c).isNotNull()) for c in (spec.key,) + spec.unique}
        broken = [(duplicate_holders(dealt_by(held, c, sizes[name]), c), c, "unique_violation") for c, held in keys.items()]
        broken += [
            (orphans(df, fk.column, parent_keys(fk, fk.column in spec.unique), fk.parent_key), fk.column, "foreign_key_violation")
            for fk in spec.foreign_keys
        ]
        parts += [rows.select(F.col(spec.key).alias("row_id"), F.lit(c).alias("column_name"), F.lit(code).alias("error_code")) for rows, c, code in broken]
        for part in parts:
            part = part.select(F.lit(name).alias("table_name"), F.col("row_id").cast("bigint").alias("row_id"), "column_name", "error_code")
            out = part if out is None else out.unionByName(part)
    return out
