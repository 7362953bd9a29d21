"""SimHash fingerprints of documents and the groups of documents whose fingerprints are close."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.components import components
from rentwise.llm.text import blocks, column
from rentwise.sources.store import workspace

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SPLIT_ABOVE = 4096


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: each bit is the majority over its shingles' XXH64 (seed 42).

    Words are separated by ASCII white space and A-Z count as a-z.  A text shorter than a
    shingle is one shingle; a null text or one without words has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(found) - shingle + 1, 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle, len(found)) - 1 :].tolist())
    digest, total, ones = xxhash.xxh64_intdigest, 0, np.zeros(64, np.int64)
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, last)
    for at in range(0, last, 1 << 16):
        part = hashes[at : at + (1 << 16)]
        bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(part)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed bigint) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches):
            marks = [fingerprint(t, shingle) for t in column(table, "text").to_pylist()]
            marks = np.array(marks, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([column(table, "doc_id"), pa.array(marks)], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def close_pairs(marks: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct values of ``fingerprint`` within ``distance`` bits.

    The 64 bits are cut into half as many segments as an exact match would need
    (``(distance + 1) / 2``), so of two close fingerprints one segment differs by a bit at
    most.  Every segment is indexed once for each of its bits, with that bit deleted: equal
    index keys bring close fingerprints together, and their whole distance is then
    verified.  Within a key only the links of a spanning forest are returned, so that the
    links are as many as the fingerprints, and never all pairs of a group of copies.
    """
    segments = (distance + 2) // 2
    cuts = [64 * i // segments for i in range(segments + 1)]
    keys = []
    for low, high in zip(cuts, cuts[1:]):
        segment = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1 if high - low < 64 else -1))
        for bit in range(high - low):
            kept = segment.bitwiseAND(F.lit(~(1 << bit)))
            keys.append(F.xxhash64(F.lit(low + bit), kept))
    indexed = marks.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*keys)).alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in _whole_keys(batches):
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(np.concatenate([starts, [len(keys)]]))
            pairs = []
            two = starts[sizes == 2]
            near = np.bitwise_count(values[two] ^ values[two + 1]) <= distance
            pairs.append(np.stack([values[two][near], values[two + 1][near]], 1))
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                pairs.append(spanning_links(values[start : start + size], distance))
            found = np.unique(np.concatenate(pairs), axis=0).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return indexed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a bigint, b bigint").distinct()


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Arrays of sorted keys and their fingerprints, cut only between keys."""
    keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, np.asarray(batch.column("key"))])
        values = np.concatenate([values, np.asarray(batch.column("fingerprint")).view(np.uint64)])
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield keys[:cut], values[:cut]
            keys, values = keys[cut:], values[cut:]
    if len(keys):
        yield keys, values


def spanning_links(values: np.ndarray, distance: int, split: bool = True) -> np.ndarray:
    """Links that connect what pairs of distinct ``values`` within ``distance`` bits connect.

    A breadth-first search over the values not reached yet: each step compares one reached
    value with those left, and every value is reached, and returned, once.  Many values are
    first split by ``distance + 1`` parts of their bits, one of which close values share.
    """
    if len(values) > SPLIT_ABOVE and split:
        cuts, links = [64 * i // (distance + 1) for i in range(distance + 2)], []
        for low, high in zip(cuts, cuts[1:]):
            part = (values >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
            order = np.argsort(part, kind="stable")
            for same in np.split(values[order], np.flatnonzero(np.diff(part[order])) + 1):
                if len(same) > 1:
                    links.append(spanning_links(same, distance, split=False))
        return np.concatenate([np.zeros((0, 2), np.uint64), *links])
    left, links = values, []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            centre = reached.pop()
            near = np.bitwise_count(left ^ centre) <= distance
            if near.any():
                found = left[near]
                links.append(np.stack([np.full(len(found), centre, np.uint64), found], 1))
                reached.extend(found)
                left = left[~near]
    return np.concatenate(links) if links else np.zeros((0, 2), np.uint64)


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id it is linked to.

    Documents are linked when their fingerprints differ by at most ``distance`` bits, and
    groups are closed over links.  Texts without words share fingerprint 0 and one group.
    Rows with equal ids keep one result row each; a null id takes part with its text but
    never names a group unless all ids of the group are null.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = workspace(spark, "simhash")
    with_fingerprints(docs, shingle).write.parquet(folder)
    marks = spark.read.parquet(folder)
    roots = components(close_pairs(marks, distance)).withColumnRenamed("node", "fingerprint")
    least = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    rooted = least.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = rooted.join(named, "root").select("fingerprint", "component_id")
    return marks.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
