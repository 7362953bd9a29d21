"""Arrow helpers for text: blocks of documents, words as integer codes, packed arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 10_000_000


def blocks(batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES, column: str = "text") -> Iterator[pa.Table]:
    """Regroup a partition's batches into tables of about ``size`` bytes of text.

    A table ends with the document that reaches the size, so a longer document is never cut.
    """
    held, room = [], size
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = min(max(start + 1, int(np.searchsorted(ends, before + room, "left")) + 1), batch.num_rows)
            held.append(batch.slice(start, stop - start))
            room -= int(ends[stop - 1]) - before
            start = stop
            if room <= 0:
                yield pa.Table.from_batches(held)
                held, room = [], size
    if held:
        yield pa.Table.from_batches(held)


def column(table: pa.Table, name: str) -> pa.Array:
    """A column of ``table`` as one array."""
    values = table.column(name).combine_chunks()
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space into coded words.

    Returns the code of every word in order, the offsets of each text's words (one more
    than there are texts), and the distinct words that the codes number.  Null texts have
    no words.
    """
    texts = pc.fill_null(texts, "")
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    ends = np.asarray(pieces.offsets).astype(np.int64)
    flat = pieces.flatten()
    full = np.asarray(pc.not_equal(flat, "")).astype(bool)
    before = np.concatenate([[0], np.cumsum(full)])
    coded = flat.filter(pa.array(full)).dictionary_encode()
    return np.asarray(coded.indices).astype(np.int32), before[ends - ends[0]], coded.dictionary


def document_of(offsets: np.ndarray) -> np.ndarray:
    """For every word, the position of its document."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def pack(level: int = 1, **arrays) -> bytes:
    """Arrays of any lengths in one value, compressed at ``level``; integers are stored by byte planes."""
    fields, columns = [], []
    for name, values in arrays.items():
        if isinstance(values, np.ndarray):
            kind = values.dtype.str
            planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.dtype.itemsize).T)
            values = pa.array([planes.tobytes()], pa.large_binary())
        else:
            kind = "list"
            values = pa.array([values.to_pylist()], pa.list_(values.type)) if not len(values) else pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        fields.append(pa.field(name, values.type, metadata={"kind": kind}))
        columns.append(values)
    sink = pa.BufferOutputStream()
    schema = pa.schema(fields)
    with pa.ipc.new_stream(sink, schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", level))) as writer:
        writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=schema))
    return sink.getvalue().to_pybytes()


def unpack(value: bytes) -> dict:
    """The arrays of a value made by ``pack``."""
    batch = pa.ipc.open_stream(value).read_next_batch()
    out = {}
    for field, values in zip(batch.schema, batch.columns):
        kind = field.metadata[b"kind"].decode()
        if kind == "list":
            out[field.name] = values.flatten()
        else:
            dtype = np.dtype(kind)
            planes = np.frombuffer(values[0].as_buffer(), np.uint8).reshape(dtype.itemsize, -1)
            out[field.name] = np.ascontiguousarray(planes.T).view(dtype).ravel()
    return out


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit mixing of unsigned integers (the finaliser of splitmix64)."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15) * np.uint64(seed + 1)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x ^= x >> np.uint64(shift)
            x *= np.uint64(factor)
        x ^= x >> np.uint64(31)
        return x


def hash_order(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The XXH64 hashes of distinct words in ascending order, and the place of each word in it."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary.cast(pa.binary()).to_pylist()), np.uint64, len(vocabulary))
    order = np.argsort(hashes)
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    return hashes[order], place


def shares(hashes: np.ndarray, count: int) -> np.ndarray:
    """Where ascending ``hashes`` are cut so that each of ``count`` equal ranges gets its own."""
    bounds = [(i << 64) // count for i in range(1, count)]
    return np.concatenate([[0], np.searchsorted(hashes, np.array(bounds, np.uint64)), [len(hashes)]]).astype(np.int64)


def by_frequency(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes renumbered so that frequent ones are small, which packs better, and the way back."""
    back = np.argsort(-np.bincount(codes, minlength=size), kind="stable").astype(np.int32)
    rank = np.empty(size, np.int32)
    rank[back] = np.arange(size, dtype=np.int32)
    return rank[codes], back
