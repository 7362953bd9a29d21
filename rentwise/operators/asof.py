"""As-of lookup: the value in force at a row's time, from a history of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_in_force(rows: DataFrame, history: DataFrame, key: str, time: str, value: str, order: str, span: str = "hour") -> DataFrame:
    """``rows`` plus ``value``: that of the last change of the same ``key`` at or before the row's ``time``.

    ``history`` holds ``key``, ``time``, ``order`` (the highest wins among equal times) and
    ``value``, never NULL.  Rows before the first change of their key get NULL.

    A key's time line is cut into spans (an hour each), so that one key with very many rows
    is worked on by many tasks: a window finds changes inside a row's own span, and the
    last change of the spans before it comes from a table with one row per key and span.
    """
    changes = history.select(key, time, F.col(order).alias("_order"), F.col(value).alias("_value")).withColumn(
        "_span", F.date_trunc(span, time)
    )
    asked = rows.drop(value).withColumn("_span", F.date_trunc(span, time))
    both = asked.withColumn("_row", F.lit(1)).unionByName(changes.withColumn("_row", F.lit(0)), allowMissingColumns=True)
    inside = Window.partitionBy(key, "_span").orderBy(time, "_row", "_order").rowsBetween(Window.unboundedPreceding, 0)
    seen = both.withColumn("_inside", F.last("_value", ignorenulls=True).over(inside)).where(F.col("_row") == 1)

    last_of_span = changes.groupBy(key, "_span").agg(F.max_by("_value", F.struct(time, "_order")).alias("_last"))
    spans = last_of_span.unionByName(asked.select(key, "_span").distinct(), allowMissingColumns=True)
    spans = spans.groupBy(key, "_span").agg(F.max("_last").alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(key, "_span", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    found = seen.join(carried, [key, "_span"], "left").withColumn(value, F.coalesce("_inside", "_carried"))
    return found.select(*[c for c in rows.columns if c != value], value)
