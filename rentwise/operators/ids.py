"""Generated ids: new rows get ``last_id + 1, + 2, ...`` in the order of a column.

A global ``row_number()`` would pull every row into one task.  Instead the rows are
range-partitioned on the order column (balanced by sampling, whatever the key density),
sorted within each partition and tagged with their position; a table of per-partition
row counts -- one row per partition, so its size is bounded by the partition count --
gives each partition its starting offset.  The tagged rows are checkpointed so that the
numbering is fixed once computed, even if executors are lost later.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row's position in its lower 33 bits


def assign_ids(
    rows: DataFrame,
    order_col: str,
    id_col: str,
    last_id: int,
    partitions: Optional[int] = None,
) -> DataFrame:
    """Adds ``id_col`` = ``last_id`` + 1, 2, ... following ascending, unique ``order_col``."""
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        rows.repartitionByRange(n, order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_row_tag", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row_tag", _POSITION_BITS))
        .withColumn("_pos", F.col("_row_tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
        .drop("_row_tag")
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # ``offsets`` has at most ``n`` rows: broadcasting it is bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        id_col, (F.lit(int(last_id)) + F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint")
    ).drop("_part", "_pos", "_offset")
