"""Column expressions shared by reports, validations and writes.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"

# A decimal number as the service's database accepts it: optional sign, digits with an
# optional point and fraction (or a fraction alone), optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blank(c: Column | str) -> Column:
    """Removes surrounding white space (space, tab, newline, carriage return, vertical tab, form feed)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def too_long(c: Column | str, limit: int) -> Column:
    """True when the text does not fit VARCHAR(limit): longer than ``limit`` once trailing spaces are cut.

    A value that is too long only because of trailing spaces fits; it is stored cut to ``limit``.
    NULL fits.  Lengths count Unicode code points.
    """
    return F.coalesce(F.length(F.rtrim(col_of(c))) > F.lit(limit), F.lit(False))


def cut_to_length(c: Column | str, limit: int) -> Column:
    """The value as VARCHAR(limit) stores it: excess trailing spaces removed, otherwise unchanged."""
    value = col_of(c)
    return F.when(F.length(value) > F.lit(limit), F.substring(value, 1, limit)).otherwise(value)


def parse_money_text(c: Column | str) -> Column:
    """Parses raw text into decimal(10,2), rounding half away from zero; NULL when it cannot be stored.

    White space around the number is ignored.  Text that is not a decimal number, or whose
    rounded magnitude is 10^8 or more, gives NULL.
    """
    text = strip_blank(c)
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast(MONEY_TYPE))


def money_text_error(c: Column | str) -> Column:
    """Error code for raw money text: ``not_null_violation``, ``invalid_value`` or NULL when it parses."""
    value = col_of(c)
    return (
        F.when(value.isNull(), F.lit("not_null_violation"))
        .when(parse_money_text(value).isNull(), F.lit("invalid_value"))
    )


def mean_to_cents(values: Column | str) -> Column:
    """Aggregate: exact mean of integer values rounded once, half away from zero, to decimal(3,2).

    Both sides of the division are decimal(20,0), which keeps 18 fractional digits before the
    single rounding cast, so no double rounding can occur (805/201 gives 4.00, 201/200 gives 1.01).
    """
    v = col_of(values)
    total = F.sum(v.cast("bigint")).cast("decimal(20,0)")
    return (total / F.count(v).cast("decimal(20,0)")).cast("decimal(3,2)")


def mean_six_places(values: Column | str) -> Column:
    """Aggregate: mean rounded half away from zero to 6 places as decimal(14,6); NULL when no value.

    Averaging a decimal(10,2) input yields decimal(14,6) in Spark, rounded half away from zero.
    """
    return F.avg(col_of(values).cast(MONEY_TYPE))


def sum_money(values: Column | str) -> Column:
    """Aggregate: sum of non-null money values as decimal(20,2); NULL when there is none."""
    return F.sum(col_of(values).cast(MONEY_TYPE)).cast("decimal(20,2)")


def exact_ratio(total: Column | str, n: Column | str, out_type: str) -> Column:
    """``total / n`` rounded once, half away from zero, to ``out_type``; NULL when ``n`` is 0 or NULL.

    For combining partial sums and counts (mean of several groups' values).  The division
    keeps at least 18 fractional digits before the rounding cast.
    """
    t, c = col_of(total), col_of(n)
    quotient = t.cast("decimal(20,2)") / c.cast("decimal(20,0)")
    return F.when(c > 0, quotient.cast(out_type))
