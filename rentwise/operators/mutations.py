"""Writes as transforms from one table state to the next: insert, update, delete,
increment, truncate and adding a column.

Parquet tables have no UPDATE, DELETE or MERGE, and no constraint is enforced on write,
so every write here validates its rows against the table spec, refuses the rows that
break a rule (each with an ``error_code``), and returns a new :class:`~rentwise.schema.Db`.

``on_error="quarantine"`` keeps the good rows, as one statement per row in ``ord`` order
would; ``on_error="raise"`` fails the whole batch, as one SQL statement does, before
anything is returned or written.
"""

from __future__ import annotations

import datetime as _dt
from typing import Callable, Iterable, Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.functions.columns import cut_to_length, too_long
from rentwise.functions.errors import RejectedBatch, first_error
from rentwise.operators.constraints import dealt_by, key_set, lookup_keys, missing_parents, sent_if_few, with_match_flag
from rentwise.operators.ids import assign_ids
from rentwise.schema import SPECS, Db, Result, TableSpec, referring_closure

Guard = Callable[[DataFrame, Db], tuple[DataFrame, list[tuple[str, Column]]]]

RATING_RULE = "rating_rule"  # reviews: a rating outside 1 to 5 is refused before any constraint
BOOKING_COUNTER = "booking_counter"  # bookings: each inserted booking raises its listing's counter
DEFAULT_RULES = (RATING_RULE, BOOKING_COUNTER)
GIVEN = "given"  # holds a row's values as they arrived while it is checked


def dedupe_requests(rows: DataFrame, order_col: str = "ord") -> DataFrame:
    """One row per ``order_col``: redelivered copies of a request count once."""
    return rows.dropDuplicates([order_col])


def fill_defaults(rows: DataFrame, spec: TableSpec, now: _dt.datetime, skip: Iterable[str] = ()) -> DataFrame:
    """Adds every spec column absent from ``rows``: its default, else NULL.

    Only absent columns are filled; an explicit NULL stays NULL.
    """
    skip = set(skip)
    missing = {}
    for c in spec.columns:
        if c.name in rows.columns or c.name in skip:
            continue
        if c.default == "now":
            # From text, so that the wall-clock value does not move with the session time zone.
            value = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
        elif c.default is not None:
            value = F.lit(c.default).cast(c.dtype)
        else:
            value = F.lit(None).cast(c.dtype)
        missing[c.name] = value
    return rows.withColumns(missing) if missing else rows


def coerce(rows: DataFrame, spec: TableSpec) -> tuple[DataFrame, Column]:
    """Casts on assignment: each spec column given in another type is cast to the spec type.

    Text becomes a date, a number or money (white space around it ignored; money rounded half
    away from zero to cents).  Returns the cast rows and a condition that is true where a
    given, non-null value could not be stored in its column (``invalid_value``).
    """
    from pyspark.sql import types as T

    from rentwise.functions.columns import parse_money_text, strip_blank

    invalid = F.lit(False)
    casts = {}
    for c in spec.columns:
        if c.name not in rows.columns or rows.schema[c.name].dataType == c.dtype:
            continue
        given = rows.schema[c.name].dataType
        raw = F.col(c.name)
        if isinstance(given, T.StringType) and c.dtype == T.DecimalType(10, 2):
            typed = parse_money_text(raw)
        elif isinstance(given, T.StringType):
            typed = strip_blank(raw).try_cast(c.dtype)
        else:
            typed = raw.try_cast(c.dtype)
        casts[c.name] = typed
        invalid = invalid | (raw.isNotNull() & typed.isNull())
    if not casts:
        return rows, F.lit(False)
    rows = rows.withColumn("_invalid_value", invalid).withColumns(casts)
    return rows, F.col("_invalid_value")


def rating_rule_check(col: str = "rating") -> tuple[str, Column]:
    """The rating trigger: a non-null rating below 1 or above 5 is refused."""
    c = F.col(col)
    return "rating_out_of_range", F.coalesce(c.isNotNull() & ~c.between(1, 5), F.lit(False))


def validate(
    db: Db,
    table: str,
    rows: DataFrame,
    *,
    guards: Optional[Guard] = None,
    rules: Iterable[str] = DEFAULT_RULES,
    now: Optional[_dt.datetime] = None,
    order_col: str = "ord",
) -> DataFrame:
    """``rows`` in stored form plus ``error_code``: the first rule each row breaks, else NULL.

    Order: value that does not fit its type, value too long, procedure guards, rating rule,
    not null, check, unique (stored or an earlier row of the batch that passes every other
    rule), foreign key.  Without
    ``order_col`` every holder of a repeated key is refused.  Values that the stored form may
    change, by a cast or a cut, are also kept as they arrived, in the struct ``given``.
    """
    spec = SPECS[table]
    rules = set(rules)
    now = now or _dt.datetime.now()
    has_order = order_col in rows.columns
    given = rows
    if has_order:
        rows = dedupe_requests(rows, order_col)
    generated_key = spec.key not in rows.columns
    altered = [
        c.name for c in spec.columns
        if c.name in rows.columns and (c.name in spec.length_limits or rows.schema[c.name].dataType != c.dtype)
    ]
    if altered:
        rows = rows.withColumn(GIVEN, F.struct(*altered))
    rows = fill_defaults(rows, spec, now, skip=[spec.key] if generated_key else [])
    rows, invalid_value = coerce(rows, spec)

    checks: list[tuple[str, Column]] = [("invalid_value", invalid_value)]
    limits = spec.length_limits
    if limits:
        long_any = F.lit(False)
        for c, n in limits.items():
            long_any = long_any | too_long(c, n)
        checks.append(("value_too_long", long_any))

    if guards is not None:
        rows, guard_checks = guards(rows, db)
        checks.extend(guard_checks)

    if table == "reviews" and RATING_RULE in rules:
        checks.append(rating_rule_check())

    required = [c for c in spec.required if not (generated_key and c == spec.key)]
    if required:
        null_any = F.lit(False)
        for c in required:
            null_any = null_any | F.col(c).isNull()
        checks.append(("not_null_violation", null_any))

    for col, low, high in spec.range_checks:
        checks.append(("check_violation", F.coalesce(F.col(col).isNotNull() & ~F.col(col).between(low, high), F.lit(False))))

    # The checks so far read the values as given; fix their outcome before the values are
    # cut to their stored form (excess trailing spaces removed), which keys are compared in.
    rows = rows.withColumn("_early_error", first_error(checks))
    checks = [("_early", F.col("_early_error").isNotNull())]
    stored_form = {c: cut_to_length(c, n) for c, n in limits.items()}
    rows = rows.withColumns(stored_form) if stored_form else rows

    unique_cols = list(spec.unique) + ([] if generated_key else [spec.key])
    size = 0 if has_order else given.count()

    for col in unique_cols:
        stored = db.table(table)
        if has_order:
            keys = lookup_keys(stored, col, rows, col)
        else:
            # A full load names about all keys, so that narrowing them would only cost memory.
            keys = key_set(dealt_by(stored.select(col), col, stored.count()), col)
        rows = with_match_flag(rows, col, keys, col, f"_stored_{col}")
    for fk in spec.foreign_keys:
        flag, parent = f"_has_{fk.column}", db.table(fk.parent)
        if flag in rows.columns:
            continue
        if has_order:
            rows = with_match_flag(rows, fk.column, lookup_keys(parent, fk.parent_key, rows, fk.column), fk.parent_key, flag)
        else:
            missing = missing_parents(rows, fk.column, parent, fk.parent_key, size, fk.column in unique_cols)
            rows = with_match_flag(rows, fk.column, sent_if_few(missing, size), fk.column, flag).withColumn(flag, ~F.col(flag))
    fk_fail = F.lit(False)
    for fk in spec.foreign_keys:
        fk_fail = fk_fail | (F.col(fk.column).isNotNull() & ~F.col(f"_has_{fk.column}"))

    # Every rule but batch uniqueness, to find the earliest passing holder of each key.
    stored_dup = F.lit(False)
    for col in unique_cols:
        stored_dup = stored_dup | F.col(f"_stored_{col}")
    passes_other = F.col("_early_error").isNull() & ~stored_dup & ~fk_fail
    rows = rows.withColumn("_passes_other", passes_other)
    if unique_cols and has_order:
        # A request batch is read twice below (its earliest passing holders, joined back to
        # it): materialize it once instead of repeating the dedupe and the lookup joins.  A
        # full table load is not copied; its second read prunes to the key columns.
        rows = rows.checkpoint(eager=True)

    batch_dup = F.lit(False)
    for col in unique_cols:
        passing = rows.where(F.col("_passes_other") & F.col(col).isNotNull())
        if has_order:
            first = passing.groupBy(col).agg(F.min(order_col).alias(f"_first_{col}"))
            rows = rows.join(first, col, "left")
            batch_dup = batch_dup | F.coalesce(F.col(order_col) > F.col(f"_first_{col}"), F.lit(False))
        else:
            holders = dealt_by(passing.select(col), col, size).groupBy(col).agg(F.count(F.lit(1)).alias("_holders"))
            repeated = sent_if_few(holders.where("_holders > 1").select(col), size)
            rows = with_match_flag(rows, col, repeated, col, f"_repeated_{col}")
            batch_dup = batch_dup | F.col(f"_repeated_{col}")

    late = first_error([("unique_violation", stored_dup | batch_dup), ("foreign_key_violation", fk_fail)])
    out = rows.withColumn("error_code", F.coalesce(F.col("_early_error"), late))
    helper = [c for c in out.columns if c.startswith("_")]
    return out.drop(*helper)


def as_given(refused: DataFrame) -> DataFrame:
    """Refused rows of ``validate`` with every value as it arrived: nothing cut, cast or blanked."""
    if GIVEN not in refused.columns:
        return refused
    names = refused.schema[GIVEN].dataType.names
    return refused.withColumns({c: F.col(f"{GIVEN}.{c}") for c in names}).drop(GIVEN)


def _stored_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.select([F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


def increment(df: DataFrame, key: str, col: str, deltas: DataFrame, delta_col: str = "delta") -> DataFrame:
    """Adds ``deltas[delta_col]`` to ``df[col]`` by key (SET c = c + d WHERE k = x); NULL plus anything stays NULL.

    ``deltas`` must hold one row per key (sum them first).  Column order is kept.
    """
    joined = df.join(deltas.select(F.col(key), F.col(delta_col).alias("_delta")), key, "left")
    raised = (F.col(col) + F.coalesce(F.col("_delta"), F.lit(0))).cast(df.schema[col].dataType)
    return joined.withColumn(col, raised).select(df.columns)


def apply_booking_counts(listings: DataFrame, accepted_bookings: DataFrame) -> DataFrame:
    """The booking counter rule: each inserted booking adds 1 to its listing's ``booking_count``."""
    deltas = accepted_bookings.groupBy("property_id").agg(F.count(F.lit(1)).alias("delta"))
    return increment(listings, "property_id", "booking_count", deltas)


def insert(
    db: Db,
    table: str,
    rows: DataFrame,
    *,
    guards: Optional[Guard] = None,
    rules: Iterable[str] = DEFAULT_RULES,
    on_error: str = "quarantine",
    now: Optional[_dt.datetime] = None,
    order_col: str = "ord",
) -> Result:
    """INSERT INTO ``table``: validates, generates ids for accepted rows in ``ord`` order,
    appends them and runs the after-insert rules.

    Rows that carry their own key keep it and do not move the id counter.
    """
    if on_error not in ("quarantine", "raise"):
        raise ValueError("on_error must be 'quarantine' or 'raise'")
    spec = SPECS[table]
    rules = tuple(rules)
    now = now or _dt.datetime.now()
    checked = validate(db, table, rows, guards=guards, rules=rules, now=now, order_col=order_col)
    if order_col in rows.columns:
        # One evaluation of a request batch's checks feeds the raise test, the ids, the
        # accepted and the refused rows.  Rows that carry their own keys (a full load) are
        # checked deterministically and written once, so they are not copied first.
        checked = checked.checkpoint(eager=True)
    if on_error == "raise":
        bad = checked.where(F.col("error_code").isNotNull())
        first_bad = bad.select(*( [order_col] if order_col in bad.columns else []), "error_code").limit(1).collect()
        if first_bad:
            row = first_bad[0].asDict()
            raise RejectedBatch(table, row["error_code"], row.get(order_col))
    accepted = checked.where(F.col("error_code").isNull()).drop("error_code", GIVEN)
    rejected = checked.where(F.col("error_code").isNotNull())

    generated_key = spec.key not in rows.columns
    last_ids = {}
    if generated_key:
        start = db.last_id(table)
        accepted = assign_ids(accepted, order_col, spec.key, start)
        last_ids[table] = start + accepted.count()
    elif db.last_ids.get(table) is not None:
        # Supplied ids do not move the counter.
        last_ids[table] = db.last_ids[table]

    new_db = db.with_appended(table, _stored_columns(accepted, spec))
    if table == "bookings" and BOOKING_COUNTER in rules:
        new_db = new_db.with_tables(listings=apply_booking_counts(db.listings, accepted))
    new_db = new_db.with_last_ids(**last_ids)

    if order_col in checked.columns:
        outcomes = accepted.select(
            order_col, F.col(spec.key).cast("bigint").alias(spec.key), F.lit(None).cast("string").alias("error_code")
        ).unionByName(rejected.select(order_col, F.lit(None).cast("bigint").alias(spec.key), "error_code"))
    else:
        outcomes = accepted.select(F.col(spec.key).cast("bigint").alias(spec.key), F.lit(None).cast("string").alias("error_code")).unionByName(
            rejected.select(F.col(spec.key).cast("bigint").alias(spec.key), "error_code")
        )
    return Result(db=new_db, accepted=accepted, rejected=as_given(rejected), outcomes=outcomes)


def update(
    db: Db,
    table: str,
    sets: dict[str, Column],
    where: Column,
    *,
    rules: Iterable[str] = DEFAULT_RULES,
    on_error: str = "quarantine",
) -> Result:
    """UPDATE ``table`` SET col = expr WHERE pred, then recheck the changed rows.

    All expressions see the old row (one ``withColumns`` of ``when(pred, v).otherwise(c)``).
    A NULL predicate leaves the row alone.  A changed row that breaks a type, a text limit,
    the rating rule, a NOT NULL column, a check, a unique key or a foreign key (including
    re-keying a row that children still refer to) keeps its old values and is reported, with
    the values refused as ``refused_<column>``.
    """
    spec = SPECS[table]
    rules = set(rules)
    df = db.table(table)
    hit = F.coalesce(where, F.lit(False))
    staged = df.withColumn("_hit", hit).withColumns({f"_raw_{c}": v for c, v in sets.items()})
    staged = staged.withColumns({f"_new_{c}": F.col(f"_raw_{c}").try_cast(spec.column(c).dtype) for c in sets})

    checks: list[tuple[str, Column]] = []
    invalid = F.lit(False)
    for c in sets:
        invalid = invalid | (F.col(f"_raw_{c}").isNotNull() & F.col(f"_new_{c}").isNull())
    checks.append(("invalid_value", invalid))
    for c in sets:
        n = spec.column(c).max_length
        if n:
            checks.append(("value_too_long", too_long(f"_new_{c}", n)))
    if table == "reviews" and "rating" in sets and RATING_RULE in rules:
        checks.append(rating_rule_check("_new_rating"))
    for c in sets:
        if c in spec.required:
            checks.append(("not_null_violation", F.col(f"_new_{c}").isNull()))
    for col, low, high in spec.range_checks:
        if col in sets:
            nc = F.col(f"_new_{col}")
            checks.append(("check_violation", F.coalesce(nc.isNotNull() & ~nc.between(low, high), F.lit(False))))

    # A changed unique value may be held neither by a row the update leaves alone nor by
    # another changed row (the statement's rows are compared with each other, not with
    # their own old values).
    duplicate = F.lit(False)
    for c in [k for k in (spec.key,) + spec.unique if k in sets]:
        new = f"_new_{c}"
        untouched = staged.where(~F.col("_hit") & F.col(c).isNotNull()).select(F.col(c).alias("_held")).distinct()
        staged = with_match_flag(staged, new, untouched, "_held", f"_held_{c}")
        changed = (
            staged.where(F.col("_hit") & F.col(new).isNotNull())
            .groupBy(F.col(new).alias(f"_value_{c}"))
            .agg(F.count(F.lit(1)).alias(f"_changed_{c}"))
        )
        staged = staged.join(changed, F.col(new) == F.col(f"_value_{c}"), "left").drop(f"_value_{c}")
        duplicate = duplicate | F.col(f"_held_{c}") | F.coalesce(F.col(f"_changed_{c}") > 1, F.lit(False))
    checks.append(("unique_violation", duplicate))

    # A changed foreign key must name an existing parent; a referenced key may not change.
    missing = F.lit(False)
    for fk in spec.foreign_keys:
        if fk.column in sets:
            new = f"_new_{fk.column}"
            parents = lookup_keys(db.table(fk.parent), fk.parent_key, staged, new)
            staged = with_match_flag(staged, new, parents, fk.parent_key, f"_parent_{fk.column}")
            missing = missing | (F.col(new).isNotNull() & ~F.col(f"_parent_{fk.column}"))
    if spec.key in sets:
        from rentwise.schema import children_of

        rekeyed = ~F.col(spec.key).eqNullSafe(F.col(f"_new_{spec.key}"))
        for child, fk in children_of(table):
            flag = f"_referenced_{child}_{fk.column}"
            refs = lookup_keys(db.table(child), fk.column, staged.where(F.col("_hit")), spec.key)
            staged = with_match_flag(staged, spec.key, refs, fk.column, flag)
            missing = missing | (F.col(flag) & rekeyed)
    checks.append(("foreign_key_violation", missing))
    error = F.when(F.col("_hit"), first_error(checks))
    staged = staged.withColumn("error_code", error)
    if on_error == "raise":
        bad = staged.where(F.col("error_code").isNotNull()).select(spec.key, "error_code").limit(1).collect()
        if bad:
            raise RejectedBatch(table, bad[0]["error_code"], bad[0][spec.key])
    apply = F.col("_hit") & F.col("error_code").isNull()
    updated = staged.withColumns({
        c: F.when(apply, F.col(f"_new_{c}") if spec.column(c).max_length is None else cut_to_length(f"_new_{c}", spec.column(c).max_length)).otherwise(F.col(c))
        for c in sets
    })
    outcomes = updated.where(F.col("_hit")).select(spec.key, *sets.keys(), "error_code")
    new_table = updated.select(df.columns)
    return Result(
        db=db.with_tables(**{table: new_table}),
        accepted=updated.where(apply).select(df.columns),
        rejected=updated.where(F.col("error_code").isNotNull()).select(
            *df.columns, *[F.col(f"_raw_{c}").alias(f"refused_{c}") for c in sets], "error_code"
        ),
        outcomes=outcomes,
    )


def delete(db: Db, table: str, where: Column, *, on_error: str = "quarantine") -> Result:
    """DELETE FROM ``table`` WHERE pred.  A NULL predicate keeps the row.

    A row still referred to by a child row cannot be deleted (``foreign_key_violation``):
    with ``quarantine`` it stays, with ``raise`` the whole delete fails.
    """
    spec = SPECS[table]
    df = db.table(table)
    hit = F.coalesce(where, F.lit(False))
    marked = df.withColumn("_hit", hit)
    from rentwise.schema import children_of

    referenced = F.lit(False)
    for child, fk in children_of(table):
        flag = f"_ref_{child}_{fk.column}"
        refs = lookup_keys(db.table(child), fk.column, marked.where(F.col("_hit")), spec.key)
        marked = with_match_flag(marked, spec.key, refs, fk.column, flag)
        referenced = referenced | F.col(flag)
    marked = marked.withColumn("error_code", F.when(F.col("_hit") & referenced, F.lit("foreign_key_violation")))
    if on_error == "raise":
        bad = marked.where(F.col("error_code").isNotNull()).select(spec.key, "error_code").limit(1).collect()
        if bad:
            raise RejectedBatch(table, bad[0]["error_code"], bad[0][spec.key])
    removed = F.col("_hit") & F.col("error_code").isNull()
    kept = marked.where(~removed).select(df.columns)
    # Ids of deleted rows are never issued again: remember the last id before it can shrink.
    return Result(
        db=db.with_tables(**{table: kept}).with_last_ids(**{table: db.last_id(table)}),
        accepted=marked.where(removed).select(df.columns),
        rejected=marked.where(F.col("error_code").isNotNull()).select(*df.columns, "error_code"),
        outcomes=marked.where(F.col("_hit")).select(spec.key, "error_code"),
    )


def truncate(db: Db, tables: list[str], *, restart_identity: bool = True, cascade: bool = True) -> Db:
    """TRUNCATE ``tables`` [RESTART IDENTITY] [CASCADE].

    With ``cascade`` every table referring to an emptied table, directly or through
    others, is emptied too; without it, truncating a referenced table is an error.
    Restarting identity makes the next id of each emptied table 1.
    """
    closure = referring_closure(tables)
    if not cascade and set(closure) != set(tables):
        extra = sorted(set(closure) - set(tables))
        raise ValueError(f"cannot truncate {tables}: referred to by {extra}; use cascade")
    emptied = {name: db.table(name).limit(0) for name in closure}
    new_db = db.with_tables(**emptied)
    if restart_identity:
        new_db = new_db.with_last_ids(**{name: 0 for name in closure})
    return new_db


def add_column(df: DataFrame, name: str, dtype: str, default) -> DataFrame:
    """ALTER TABLE .. ADD COLUMN IF NOT EXISTS name dtype DEFAULT default.

    Existing rows take the default; a table that already has the column is unchanged.
    """
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(default).cast(dtype))
