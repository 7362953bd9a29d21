"""Binary files of token ids in document order, with constant-time access by document key.

A file is a shard: a header of little-endian 64-bit integers, then these sections, whose
lengths the header holds:

* ``ids``: all ids, raw, as unsigned integers of ``width`` bytes
* ``ends``: for each document the number of ids up to its end (uint64)
* ``keys``: each document's key (int64), ascending; the first ``nulls`` have none
* ``levels``, ``bits``, ``ranks``: a minimal perfect hash of the distinct keys
* ``marks``, ``places``: for each hash slot the key's fingerprint and its first document

The perfect hash has one bit table a level.  A key that lands alone in a level's table
sets its bit; the others go on to the next level.  A key's slot is the rank of its bit.

A small table beside the files, ``_directory``, names each file with its range of keys, so
that a key leads to its file and, through the file's hash, to the place of its ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.bpe import Memo, laid_out
from rentwise.llm.text import blocks, column, mixed, words

MAGIC = int.from_bytes(b"tokenids", "little")
SECTIONS = {"ids": None, "ends": "<u8", "keys": "<i8", "levels": "<u8", "bits": "<u8", "ranks": "<u8", "marks": "<u4", "places": "<u4"}
#: ``before`` counts the ids in earlier files of the same partition; ``first`` and ``last`` are keys.
FACTS = ["magic", "partition", "before", "width", "documents", "tokens", "nulls", "first", "last"]
HEADER = [*FACTS, *SECTIONS]
SHARD_BYTES = 10_000_000


def perfect_hash(keys: np.ndarray) -> dict[str, np.ndarray]:
    """The tables of a minimal perfect hash of distinct 64-bit ``keys``."""
    left, levels, tables = keys.view(np.uint64), [], []
    while len(left):
        size = -(-2 * len(left) // 64) * 64
        spot = (mixed(left, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(spot, minlength=size) == 1
        tables.append(np.packbits(alone, bitorder="little").view("<u8"))
        levels.append(size)
        left = left[~alone[spot]]
    bits = np.concatenate([np.zeros(0, "<u8"), *tables])
    ones = np.bitwise_count(bits).astype(np.uint64)
    return {"levels": np.array(levels, "<u8"), "bits": bits, "ranks": np.cumsum(ones, dtype=np.uint64) - ones}


def slots(tables: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's slot; a key that is not in the hash has any slot, or -1."""
    keys = keys.view(np.uint64)
    found, base = np.full(len(keys), -1, np.int64), 0
    for level, size in enumerate(tables["levels"].tolist()):
        open_ = np.flatnonzero(found < 0)
        spot = (mixed(keys[open_], level) % np.uint64(size)).astype(np.int64) + base
        word, bit = tables["bits"][spot >> 6], (spot & 63).astype(np.uint64)
        below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        there = (word >> bit & np.uint64(1)).astype(bool)
        found[open_[there]] = (tables["ranks"][spot >> 6] + below)[there]
        base += size
    return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys.view(np.uint64), 99) >> np.uint64(32)).astype("<u4")


def shard(keys: pa.Array, ids: pa.ListArray, width: int, partition: int, before: int) -> bytes:
    """The bytes of one file: documents' ``keys`` in ascending order, nulls first, and their ids."""
    known = np.asarray(keys.drop_null()).astype("<i8")
    distinct, first = np.unique(known, return_index=True)
    tables = perfect_hash(distinct)
    marks, places = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<u4")
    at = slots(tables, distinct)
    marks[at], places[at] = fingerprints(distinct), first + keys.null_count
    offsets = np.asarray(ids.offsets)
    flat = np.asarray(ids.values)[offsets[0] : offsets[-1]]
    parts = {
        "ids": flat.astype(f"<u{width}"), "ends": (offsets[1:] - offsets[0]).astype("<u8"),
        "keys": np.concatenate([np.zeros(keys.null_count, "<i8"), known]), **tables, "marks": marks, "places": places,
    }
    first, last = (int(known[0]), int(known[-1])) if len(known) else (0, 0)
    header = [MAGIC, partition, before, width, len(keys), len(flat), keys.null_count, first, last, *(parts[s].nbytes for s in SECTIONS)]
    return b"".join([np.array(header, "<i8").tobytes(), *(parts[s].tobytes() for s in SECTIONS)])


def header_of(content) -> dict:
    """The header fields of a file's bytes."""
    header = dict(zip(HEADER, np.frombuffer(content, "<i8", len(HEADER)).tolist()))
    if header["magic"] != MAGIC:
        raise ValueError("not a file of token ids")
    return header


def opened(content) -> dict:
    """The header fields and sections of a file's bytes, or of a memory map; nothing is copied."""
    header = header_of(content)
    out, at = {k: header[k] for k in FACTS}, 8 * len(HEADER)
    for section, kind in SECTIONS.items():
        kind = np.dtype(kind or f"<u{header['width']}")
        out[section] = np.frombuffer(content, kind, header[section] // kind.itemsize, at)
        at += header[section]
    return out


def places(file: dict, keys: np.ndarray) -> np.ndarray:
    """The place of the first document with each key in an opened file, by its hash; -1 without one."""
    if not len(file["marks"]):
        return np.full(len(keys), -1)
    slot = slots(file, keys)
    there = (slot >= 0) & (file["marks"][slot] == fingerprints(keys))
    place = np.where(there, file["places"][slot].astype(np.int64), -1)
    # A fingerprint can be right by chance; the key itself can't.
    return np.where(file["keys"][place] == keys, place, -1)


def lookup(file: dict, key: int) -> list[np.ndarray]:
    """The ids of every document with this key in an opened file; a constant number of reads finds the first."""
    found, place = [], int(places(file, np.array([key], np.int64))[0])
    while 0 <= place < file["documents"] and file["keys"][place] == key:
        found.append(file["ids"][int(file["ends"][place - 1]) if place else 0 : int(file["ends"][place])])
        place += 1
    return found


def write(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1) -> None:
    """Write the ids of every row's text, each followed by ``end_id``, to files under ``folder``.

    Documents are in ascending order of the integer ``doc_id`` within and across files,
    null ids first.  A null text counts as an empty one.  Rows with equal ids are all
    written.  Ids take two bytes where the vocabulary allows it, else four.  Each file
    holds about 10 MB of text, or one longer document.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        memo = Memo.of(definition)
        width = 2 if max(memo.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        before = 0
        for table in blocks(batches, SHARD_BYTES):
            codes, offsets, vocabulary = words(column(table, "text"))
            end = len(vocabulary)
            ids = pa.concat_arrays([memo.encode(vocabulary), pa.array([[end_id]], pa.list_(pa.int32()))])
            codes = np.insert(codes, offsets[1:], end)
            ids = laid_out(ids, codes, offsets + np.arange(len(offsets)))
            content = shard(column(table, "doc_id"), ids, width, partition, before)
            before += len(ids.values)
            yield pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # The text writer puts a value's bytes in the file as they are, with a line feed after them.
    files = ordered.mapInArrow(run, "content binary").select(F.col("content").cast("string"))
    files.write.option("maxRecordsPerFile", 1).text(folder)

    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [header_of(x.as_buffer()) for x in batch.column("head")]
            columns = [pa.array([h[k] for h in heads], pa.int64()) for k in FACTS[1:]]
            yield pa.RecordBatch.from_arrays([batch.column("name"), *columns], ["name", *FACTS[1:]])

    heads = _files(spark, folder).select(
        F.element_at(F.split("path", "/"), -1).alias("name"), F.substring("content", 1, 8 * len(HEADER)).alias("head")
    )
    heads.mapInArrow(facts, ", ".join(["name string", *(f"{k} bigint" for k in FACTS[1:])])).write.parquet(f"{folder}/_directory")


def _files(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(list(paths))


def find(spark: SparkSession, folder: str, keys: Sequence[int]) -> DataFrame:
    """``doc_id`` and ``ids`` of every document with one of ``keys``; only files whose range holds a key are opened."""
    wanted = np.unique(np.array(keys, np.int64))
    near = F.exists(F.lit(wanted.tolist()).cast("array<bigint>"), lambda key: key.between(F.col("first"), F.col("last")))
    named = spark.read.parquet(f"{folder}/_directory").where((F.col("documents") > F.col("nulls")) & near).select("name").collect()
    if not named:
        return spark.createDataFrame([], "doc_id bigint, ids array<bigint>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = opened(content.as_buffer())
                found = [(key, ids.astype(np.int64)) for key in wanted.tolist() for ids in lookup(file, key)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in found], pa.int64()), pa.array([i for _, i in found], pa.list_(pa.int64()))], ["doc_id", "ids"]
                )

    return _files(spark, *(os.path.join(folder, r.name) for r in named)).select("content").mapInArrow(run, "doc_id bigint, ids array<bigint>")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the files under ``folder``.

    Returns ``doc_id``; ``start``, the number of ids of all documents before it; ``ids``,
    its ids as little-endian unsigned 32-bit integers.  A document with a key is found
    through its file's hash; a file whose hash does not know its own keys is an error.
    """
    # One row a partition of the job that wrote the files.
    totals = spark.read.parquet(f"{folder}/_directory").groupBy("partition").agg(F.sum("tokens").alias("tokens")).orderBy("partition").collect()
    sums = np.cumsum([0, *(r.tokens for r in totals)]).tolist()
    bases = {r.partition: base for r, base in zip(totals, sums)}

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = opened(content.as_buffer())
                nulls, keys = file["nulls"], file["keys"].astype(np.int64)
                distinct, repeats = np.unique(keys[nulls:], return_counts=True)
                firsts = places(file, distinct)
                if (firsts < 0).any():
                    raise ValueError("a file's hash does not know all of its keys")
                # Documents with the same key follow the first one.
                again = np.arange(len(keys) - nulls) - np.repeat(np.cumsum(repeats) - repeats, repeats)
                place = np.concatenate([np.arange(nulls), np.repeat(firsts, repeats) + again])
                ends = np.concatenate([[0], file["ends"].astype(np.int64)])
                starts, ends = ends[place], ends[place + 1]
                base = bases[file["partition"]] + file["before"]
                for at in range(0, len(place), 2000):
                    part = slice(at, at + 2000)
                    ids = [file["ids"][a:b].astype("<u4").tobytes() for a, b in zip(starts[part].tolist(), ends[part].tolist())]
                    missing = np.arange(at, at + len(ids)) < nulls
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[part], mask=missing), pa.array(starts[part] + base), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"]
                    )

    return _files(spark, folder).select("content").mapInArrow(documents, "doc_id bigint, start bigint, ids binary")
