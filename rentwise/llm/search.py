"""Exact search for the vectors with the highest inner products, by buckets of like length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.llm.text import pack, unpack
from rentwise.sources.store import workspace

BUCKET_ROWS = 4096
QUERY_ROWS = 1024
#: Local cosine thresholds from here on are checked by coordinates first.
STEEP = 0.6
LEADING = 8


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """``vectors`` (``vec_id``, ``vector`` of bigint) in packed blocks of ``rows`` at most, by length.

    A range of lengths is a partition, and its rows are in descending order of length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, held = [], [], 0

        def block() -> pa.RecordBatch:
            vectors = np.concatenate(parts)
            longest = float(np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max()))
            body = pack(ids=np.concatenate(ids), flat=vectors.ravel())
            return pa.RecordBatch.from_arrays([pa.array([longest]), pa.array([vectors.shape[1]]), pa.array([body], pa.binary())], ["longest", "size", "body"])

        for batch in batches:
            sizes = np.asarray(batch.column("size"))
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(sizes)]
            for a, b in zip(cuts, cuts[1:]):
                while a < b:
                    if parts and (held == rows or parts[0].shape[1] != sizes[a]):
                        yield block()
                        ids, parts, held = [], [], 0
                    n = min(b - a, rows - held)
                    piece = batch.slice(a, n)
                    ids.append(np.asarray(piece.column("vec_id")))
                    parts.append(np.asarray(piece.column("vector").flatten()).reshape(n, int(sizes[a])))
                    held, a = held + n, a + n
        if parts:
            yield block()

    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    ordered = vectors.select("vec_id", "vector", F.size("vector").alias("size"), length.alias("length"))
    ordered = ordered.repartitionByRange("size", F.desc("length"), "vec_id").sortWithinPartitions("size", F.desc("length"), "vec_id")
    return ordered.mapInArrow(run, "longest double, size bigint, body binary")


def best_of_bucket(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[np.ndarray]:
    """Columns of query id, id and product of each query's ``k`` best in a bucket that reach ``least``.

    A product is the cosine times both lengths, so a query needs a cosine of ``least`` over
    the lengths here: its local threshold.  Over 1, the bucket is skipped.  A steep
    threshold prunes by coordinates: the leading ones are multiplied, and the lengths of
    the rest bound what they can add.  A flat one prunes by length alone.  What is left is
    multiplied out; products are of integers and exact.
    """
    query_length, length = (np.sqrt((x.astype(float) ** 2).sum(axis=1)) for x in (queries, vectors))
    with np.errstate(divide="ignore", invalid="ignore"):
        local = np.where(least == -np.inf, -np.inf, least / (query_length * length.max() + 1e-9))
    out, slack = [np.zeros((3, 0), np.int64)], 1e-9
    order = np.argsort(-np.abs(vectors.astype(float)).sum(axis=0), kind="stable")
    head, tail = order[:LEADING], order[LEADING:]
    tail_length = np.sqrt((vectors[:, tail].astype(float) ** 2).sum(axis=1))
    for steep in (True, False):
        chosen = np.flatnonzero((local <= 1 + slack) & ((local >= STEEP) == steep))
        for at in range(0, len(chosen), 64):
            part = chosen[at : at + 64]
            q = queries[part]
            if steep:
                bound = q[:, head].astype(float) @ vectors[:, head].T + np.sqrt((q[:, tail].astype(float) ** 2).sum(axis=1))[:, None] * tail_length
            else:
                bound = query_length[part][:, None] * length
            candidate = (bound * (1 + slack) + slack >= least[part][:, None]).any(axis=0)
            rows = np.flatnonzero(candidate)
            if not len(rows):
                continue
            products = exact_products(q, vectors[rows])
            open_ = (ids[rows] != query_ids[part][:, None]) & (products >= least[part][:, None])
            for i, query in enumerate(part):
                mine = np.flatnonzero(open_[i])
                if len(mine) > k:
                    border = np.partition(products[i, mine], len(mine) - k)[len(mine) - k]
                    mine = mine[products[i, mine] >= border]
                    mine = mine[np.lexsort((ids[rows[mine]], -products[i, mine]))[:k]]
                out.append(np.stack([np.full(len(mine), query_ids[query]), ids[rows[mine]], products[i, mine]]))
    return list(np.concatenate(out, axis=1))


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The integer inner products of all rows; in floating point where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``vector``, an array of bigint.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller id, a query's own id is left
    out, and a query with fewer others gets all.  Only vectors of the same size are
    compared; null ids, null vectors and vectors with a null take no part.  Ids must be
    unique; no queries give no rows.

    Each block of queries meets each bucket once.  The bucket of longest vectors comes
    first: a query's ``k``-th product there is what all other buckets have to reach.
    """
    spark = vectors.sparkSession
    folder = workspace(spark, "search")
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()) & (F.size("vector") > 0)
    for name, rows, size in (("buckets", vectors, BUCKET_ROWS), ("queries", queries, QUERY_ROWS)):
        _blocks(rows.where(usable).select("vec_id", "vector"), size).write.parquet(f"{folder}/{name}")
    buckets = spark.read.parquet(f"{folder}/buckets")
    asked = spark.read.parquet(f"{folder}/queries").select(F.monotonically_increasing_id().alias("asked"), "size", F.col("body").alias("query"))
    first = buckets.groupBy("size").agg(F.max_by("body", "longest").alias("body"))

    def best(row: dict, least: np.ndarray | None) -> tuple[np.ndarray, list[np.ndarray]]:
        query, bucket, shape = unpack(row["query"]), unpack(row["body"]), (-1, row["size"])
        least = np.full(len(query["ids"]), -np.inf) if least is None else least
        found = best_of_bucket(query["flat"].reshape(shape), query["ids"], least, bucket["ids"], bucket["flat"].reshape(shape), k)
        return query["ids"], found

    def thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, (query, _, product) = best(row, None)
                order = np.lexsort((product, query))
                starts, ends = (np.searchsorted(query[order], ids, side) for side in ("left", "right"))
                least = np.where(ends - starts == k, product[order][np.minimum(starts, max(len(order) - 1, 0))] if len(order) else 0, -np.inf)
                yield pa.RecordBatch.from_arrays([pa.array([row["asked"]]), pa.array([pack(least=least)], pa.binary())], ["asked", "least"])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, found = best(row, unpack(row["least"])["least"])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    least = asked.join(first, "size").mapInArrow(thresholds, "asked bigint, least binary")
    met = asked.join(least, "asked").join(buckets.select("size", "body"), "size")
    found = met.mapInArrow(products, "query_id bigint, vec_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
