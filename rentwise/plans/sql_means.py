"""Exact rounded means written in SQL, for the reference queries that check the reports.

Spark rounds a decimal mean half away from zero.  DuckDB averages decimals as doubles,
so the reference SQL computes the same rounding from exact integer sums instead.
"""


def mean_money_6(col: str) -> str:
    """Mean of a decimal(10,2) column rounded half away from zero to decimal(14,6)."""
    cents = f"CAST(round(sum({col}) * 100) AS HUGEINT)"
    n = f"count({col})"
    scaled = f"sign({cents}) * ((20000 * abs({cents}) + {n}) // (2 * {n}))"
    return f"CAST(CAST({scaled} AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6))"


def ratio_6(total: str, n: str) -> str:
    """``total / n`` (non-negative integers) rounded half away from zero to decimal(14,6); NULL when n is 0."""
    scaled = f"(2000000 * CAST({total} AS HUGEINT) + {n}) // (2 * {n})"
    return f"CASE WHEN {n} > 0 THEN CAST(CAST({scaled} AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) END"


def ratio_2(total: str, n: str) -> str:
    """``total / n`` (non-negative integers) rounded half away from zero to decimal(3,2); NULL when n is 0."""
    scaled = f"(200 * CAST({total} AS HUGEINT) + {n}) // (2 * {n})"
    return f"CASE WHEN {n} > 0 THEN CAST(CAST({scaled} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(3,2)) END"


def mean_int_6(col: str) -> str:
    return ratio_6(f"sum({col})", f"count({col})")


def mean_int_2(col: str) -> str:
    return ratio_2(f"sum({col})", f"count({col})")
