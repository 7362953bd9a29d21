"""Connected components of a graph given as pairs, by rounds of distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.sources.store import workspace


def components(pairs: DataFrame) -> DataFrame:
    """The smallest node that each node of ``pairs`` (``a``, ``b``) can reach: ``node``, ``root``.

    Nodes are of any orderable type.  Every round links each node's larger neighbours, then
    its smaller ones, to the smallest node it knows, until every link is a star around a
    root; the rounds grow with the logarithm of the largest component.  Each round is
    written to the shared checkpoint folder, so a lost executor repeats one round at most.
    Pairs with a null or with equal ends are ignored; no pairs give no rows.
    """
    spark = pairs.sparkSession
    folder = workspace(spark, "components")

    def stored(links: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        path = f"{folder}/{step}"
        links.write.parquet(path)
        read = spark.read.parquet(path)
        state = read.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return read, tuple(state)

    def larger_first(links: DataFrame) -> DataFrame:
        return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    links, state = stored(larger_first(pairs), 0)
    step = 0
    while state[0]:
        step += 1
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        wide = larger_first(wide)
        least = wide.groupBy("a").agg(F.min("b").alias("root"))
        joined = wide.join(least, "a")
        narrow = joined.select("b", "root").union(least.select(F.col("a").alias("b"), "root"))
        links, now = stored(larger_first(narrow.select(F.col("b").alias("a"), F.col("root").alias("b"))), step)
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
