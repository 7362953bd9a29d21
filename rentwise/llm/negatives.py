"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a match."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.llm.search import exact_products
from rentwise.sources.store import workspace

#: How many anchors and rows meet in one piece of work, about.
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 16_384, 32_768
_SLAB = 64


def leading(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, ties to the smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten()
    return np.asarray(flat).reshape(len(table), -1)


def _met(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], choose: Callable, schema: str) -> DataFrame:
    """What ``choose`` picks for each anchor among all rows with vectors of the same size.

    Anchors and rows are dealt into parts of bounded size by their ids, and each pair of
    parts meets under a key of its own.  ``choose`` takes an anchor as a dict, its scores and
    the columns of the rows, and yields their places, each with the columns to add.
    """
    across, down = (max(1, -(-n // size)) for n, size in zip(counts, (ANCHORS_AT_ONCE, ROWS_AT_ONCE)))

    def part(count: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def meet(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        names, found = [x.split()[0] for x in schema.split(", ")], []
        if len(mine) and len(theirs):
            asked, vectors, others = mine.drop(["vector"]).to_pylist(), _matrix(mine), _matrix(theirs)
            ids, labels = (np.asarray(theirs.column(name)) for name in ("vec_id", "label"))
            for at in range(0, len(mine), _SLAB):
                for anchor, scores in zip(asked[at : at + _SLAB], exact_products(vectors[at : at + _SLAB], others)):
                    for places, *more in choose(anchor, scores, ids, labels):
                        columns = (np.full(len(places), x) for x in (anchor["vec_id"], *more))
                        found.append(np.stack([*columns, ids[places], scores[places]]))
        found = np.concatenate(found, axis=1) if found else np.zeros((len(names), 0), np.int64)
        return pa.table([pa.array(x) for x in found], names)

    keys = ["size", "across", "down"]
    left = anchors.withColumns({"size": F.size("vector"), "across": part(across)}).withColumn("down", every(down))
    right = rows.withColumns({"size": F.size("vector"), "down": part(down)}).withColumn("across", every(across))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, schema)


def _best(found: DataFrame, keys: list[str], score: str, row: str, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row))
    return found.withColumn("place", place).where(F.col("place") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, lowest: int = 80, highest: int = 100
) -> DataFrame:
    """For each anchor and each of its best matches, the best rows of other labels within reach of the match.

    Both inputs hold ``vec_id``, ``label`` and ``vector`` (array of bigint); the score of two
    rows is their inner product.  An anchor's positives are the ``positives`` other rows of
    its label with the highest scores.  A negative has another label and a score of
    ``lowest`` to ``highest`` percent of the positive's.  Higher scores come first, ties go to
    the smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    The windows of an anchor's positives overlap, but their upper limits cut the scores into
    slots that don't.  Each piece of work keeps the best rows of every slot, so it sends on a
    bounded number an anchor, and the best below a positive's limit are the first ones of
    its slot and those under it.

    Rows without an id, a label or a vector, or with a null in it, take no part; rows that
    share an id count once, as the one with the smallest label and vector.  Only vectors of
    the same size are compared.
    """
    spark, folder = vectors.sparkSession, workspace(vectors.sparkSession, "negatives")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    for name, table in (("rows", vectors), ("anchors", anchors)):
        row = F.struct(F.col("label").cast("bigint").alias("label"), "vector")
        table.where(usable).groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*").write.parquet(f"{folder}/{name}")
    rows, asked = (spark.read.parquet(f"{folder}/{name}") for name in ("rows", "anchors"))
    counts = asked.count(), rows.count()

    def same_label(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        mine = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        yield (mine[leading(scores[mine], ids[mine], positives)],)

    def by_slot(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        limits = np.array(anchor["scores"])
        open_ = np.flatnonzero((labels != anchor["label"]) & (scores * 100 >= limits[0] * lowest))
        slots = len(limits) - np.searchsorted(limits * highest, scores[open_] * 100)
        for slot in range(1, len(limits) + 1):
            mine = open_[slots == slot]
            if len(mine):
                yield mine[leading(scores[mine], ids[mine], negatives)], slot

    matches = _met(asked, rows, counts, same_label, "anchor_id bigint, positive_id bigint, positive_score bigint")
    _best(matches, ["anchor_id"], "positive_score", "positive_id", positives).write.parquet(f"{folder}/positives")
    matches = spark.read.parquet(f"{folder}/positives")
    limits = matches.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list("positive_score")).alias("scores"))
    found = _met(asked.join(limits, "vec_id"), rows, counts, by_slot, "anchor_id bigint, slot bigint, negative_id bigint, negative_score bigint")
    found = _best(found, ["anchor_id", "slot"], "negative_score", "negative_id", negatives)

    # At most ``positives * negatives`` rows an anchor, from the highest slot down.
    entry = F.struct((-F.col("negative_score")).alias("order"), "negative_id", "negative_score", "slot")
    merged = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(entry)).alias("found"))
    below = F.slice(F.filter("found", lambda x: x["slot"] >= F.col("place")), 1, negatives)
    near = F.filter(below, lambda x: x["negative_score"] * 100 >= F.col("positive_score") * lowest)
    return (
        matches.join(merged, "anchor_id")
        .select("anchor_id", "positive_id", "positive_score", F.posexplode(near).alias("rank", "negative"))
        .select("anchor_id", "positive_id", (F.col("rank") + 1).alias("rank"), "negative.negative_id", "positive_score", "negative.negative_score")
    )
