"""Removal of repeated lines: of every group of equal or similar lines, one line stays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.components import components
from rentwise.llm.text import blocks, column, mixed
from rentwise.sources.store import workspace

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 12, 5
ALL_PAIRS_UP_TO = 8
BLOCK_LINES = 256
#: If two lines fill so many bins themselves, so many bits of their outlines may differ; with fewer bins, all may.
UNLIKE_BITS = ((14, 22), (48, 18))
_BLOCK = 4_000_000
_SLAB = 4096
#: Up to so many open pairs of two blocks are compared one by one, which is faster than counting for all lines.
FEW_PAIRS = 8192
#: Lines hashed at once: few enough for the arrays to stay in the processor's cache.
_AT_ONCE = 500
#: Lines' keys are dealt into ranges of about so many, one for each task.
RANGE_KEYS = 500_000
_PACKED = 10_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _runs(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The characters of UTF-8 text, and for every run of five characters one 64-bit number."""
    points = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    n = max(len(points) - SHINGLE + 1, 0)
    wide = points.astype(np.uint64)
    found = wide[:n].copy()
    for k in range(1, SHINGLE):
        found *= _FACTOR
        found += wide[k : k + n]
    return points, found


@lru_cache(maxsize=8192)
def shingles(line: bytes) -> np.ndarray:
    """The distinct runs of five characters of a line, each as one number, in ascending order."""
    found = np.sort(_runs(line)[1])
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def similarity(a: bytes, b: bytes) -> float:
    """The exact Jaccard similarity of two lines' shingles."""
    x, y = sorted((shingles(a), shingles(b)), key=len)
    if not len(x):
        return 0.0
    common = np.count_nonzero(y[np.minimum(y.searchsorted(x), len(y) - 1)] == x)
    return common / (len(x) + len(y) - common)


def band_keys(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every line its ``BANDS`` keys and its outline; lines with equal keys are candidates for similarity.

    A line's shingles are hashed once and dealt to as many bins as the signature is long;
    the signature holds each bin's least hash, and an empty bin takes the next full one's.
    The outline has one bit of each bin, and over them one for each number of full bins in
    ``UNLIKE_BITS`` that the line reaches.  Lines have at least one shingle each and no line feeds.
    """
    bins = BANDS * BAND_ROWS
    points, runs = _runs(b"\n".join(lines))
    ends = np.concatenate([np.flatnonzero(points == 10), [len(points)]])
    keep = np.ones(len(points), bool)
    for back in range(SHINGLE):
        keep[ends[:-1] - back] = False
    hashes = mixed(runs[keep[: len(runs)]])
    owner = np.repeat(np.arange(len(lines)) * bins, np.diff(ends, prepend=-1) - SHINGLE)
    slot = owner + ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    least = np.full(len(lines) * bins, 1 << 32, np.uint64)
    np.minimum.at(least, slot, hashes & np.uint64(0xFFFFFFFF))
    least = least.reshape(-1, bins)
    full = least < 1 << 32
    sparse = np.flatnonzero(~full.all(axis=1))
    place = np.where(np.tile(full[sparse], 2), np.arange(2 * bins), 2 * bins)
    source = np.minimum.accumulate(place[:, ::-1], axis=1)[:, ::-1][:, :bins]
    row, gap = np.nonzero(~full[sparse])
    taken = source[row, gap]
    least[sparse[row], gap] = mixed(least[sparse[row], taken % bins] + ((taken - gap).astype(np.uint64) << np.uint64(32))) & np.uint64(0xFFFFFFFF)
    keys = np.zeros((len(lines), BANDS), np.uint64)
    for number in range(BAND_ROWS):
        keys = mixed(keys ^ least[:, number::BAND_ROWS], number)
    outline = (least & np.uint64(1)) @ (np.uint64(1) << np.arange(bins, dtype=np.uint64))
    for level, (least_full, _) in enumerate(UNLIKE_BITS):
        outline |= (full.sum(axis=1) >= least_full).astype(np.uint64) << np.uint64(bins + level)
    return mixed(keys ^ np.arange(BANDS, dtype=np.uint64)).view(np.int64), outline.view(np.int64)


def may_be_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the outlines of two lines allow a similarity of ``SIMILARITY``.

    At that similarity about 6 of 60 bits differ, and of unrelated lines 30.  The limits are
    so wide that fewer than one similar pair in 10,000 is turned away.
    """
    bins = BANDS * BAND_ROWS
    a, b = a.view(np.uint64), b.view(np.uint64)
    unlike = np.bitwise_count((a ^ b) & np.uint64((1 << bins) - 1))
    limit = np.full(unlike.shape, bins)
    for level, (_, most) in enumerate(UNLIKE_BITS):
        limit[(a & b) >> np.uint64(bins + level) & np.uint64(1) == 1] = most
    return unlike <= limit


def _lines(table: pa.Table, least: int = 1) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray]:
    """Of all lines with ``least`` characters that are not blank: row, number in the row, bytes and 64-bit hash."""
    split = pc.split_pattern(pc.fill_null(column(table, "text"), ""), "\n")
    counts = np.asarray(pc.list_value_length(split)).astype(np.int64)
    row = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    flat = split.flatten()
    taken = pc.and_(pc.greater_equal(pc.utf8_length(flat), least), pc.greater(pc.binary_length(pc.ascii_trim_whitespace(flat)), 0))
    lines = flat.filter(taken).cast(pa.binary()).to_pylist()
    digest = xxhash.xxh64_intdigest
    marks = np.fromiter(map(digest, lines), np.uint64, len(lines)).view(np.int64)
    taken = np.asarray(taken)
    return row[taken], number[taken], lines, marks


def packed_by_range(members: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Rows of key, line and outline as one value for each range of keys that they touch."""
    part = (members[:, 0].view(np.uint64) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    order = np.argsort(part.astype(np.uint16 if ranges < 1 << 16 else np.int64), kind="stable")
    counts = np.bincount(part.view(np.int64), minlength=ranges)
    found = np.flatnonzero(counts)
    offsets = (np.concatenate([[0], np.cumsum(counts[found])]) * members[0].nbytes).astype(np.int32)
    packed = pa.BinaryArray.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(offsets), pa.py_buffer(members.take(order, axis=0))])
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), packed], ["range", "members"])


def similar_lines(docs: DataFrame, count: int) -> DataFrame:
    """Links ``a``, ``b`` between lines' hashes that connect all lines whose similarity is 0.8 or more.

    Lines that share a band key are compared, unless their outlines rule out that they are
    similar: without that, chance meetings would grow with the square of the corpus.  Up to eight lines of a key are compared in
    pairs.  A key with more is a crowd, mostly variants of one line: each line is compared
    with the first and with the one before it, which joins most of them.  The lines that
    this leaves outside the crowd's largest group then meet all of the crowd, in blocks, so
    that no link between groups is lost.  ``count`` is the number of lines, about; it sets
    into how many ranges their keys are dealt, one for each task.
    """
    ranges = 1 + count * BANDS // RANGE_KEYS
    spark = docs.sparkSession

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches, _BLOCK):
            _, _, lines, marks = _lines(table, SHINGLE)
            if lines:
                marks, first = np.unique(marks, return_index=True)
                parts = [band_keys([lines[i] for i in first[at : at + _AT_ONCE]]) for at in range(0, len(first), _AT_ONCE)]
                keys, outlines = map(np.concatenate, zip(*parts))
                members = np.stack([keys.ravel(), np.repeat(marks, BANDS), np.repeat(outlines, BANDS)], 1)
                yield from (packed_by_range(members[at : at + _PACKED], ranges) for at in range(0, len(members), _PACKED))

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = [np.frombuffer(x.as_buffer(), np.int64) for batch in batches for x in batch.column("members")]
        members = with_shared_keys(np.concatenate([np.zeros(0, np.int64), *packed]).reshape(-1, 3))
        if members.size:
            keys, lines, outlines = distinct_members(members)
            a, b, crowded = candidate_pairs(keys)
            near = may_be_similar(outlines[a], outlines[b])
            found = [pa.array(lines[x]) for x in (a, b)] + [pa.array(x, mask=~crowded) for x in (keys[a], outlines[a], outlines[b])]
            found = pa.RecordBatch.from_arrays([*found, pa.array(near)], ["a", "b", "crowd", "outline_a", "outline_b", "near"])
            yield found.filter(pa.array(near | crowded))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches, _BLOCK):
            _, _, lines, marks = _lines(table, SHINGLE)
            marks, first = np.unique(marks, return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(marks), pa.array([lines[i] for i in first], pa.binary())], ["line", "bytes"])

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("bytes_a").to_pylist(), batch.column("bytes_b").to_pylist())
            yield batch.select(["a", "b"]).filter(pa.array([similarity(x, y) >= SIMILARITY for x, y in pairs], pa.bool_()))

    text = docs.select("text")
    folder = workspace(spark, "lines")
    keys = text.mapInArrow(keyed, "range int, members binary")
    pairs = keys.repartitionById(ranges, "range")
    pairs = pairs.mapInArrow(paired, "a bigint, b bigint, crowd bigint, outline_a bigint, outline_b bigint, near boolean")
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    named = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    lines = text.mapInArrow(texts, "line bigint, bytes binary").join(named, "line", "left_semi")
    lines.groupBy("line").agg(F.first("bytes").alias("bytes")).write.parquet(f"{folder}/texts")
    lines = spark.read.parquet(f"{folder}/texts")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        both = pairs.distinct().join(lines.toDF("a", "bytes_a"), "a").join(lines.toDF("b", "bytes_b"), "b")
        both.select("a", "b", "bytes_a", "bytes_b").mapInArrow(near, "a bigint, b bigint").write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = verified(pairs.where("near").select("a", "b"), "links")
    ends = "inline(array(struct(a as line, outline_a as outline), struct(b as line, outline_b as outline)))"
    crowds = pairs.where("crowd is not null").selectExpr("crowd", ends).distinct()
    if crowds.isEmpty():
        return links
    components(links).toDF("line", "root").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    grouped = crowds.join(groups, "line", "left")
    grouped.select("crowd", "line", "outline", F.coalesce("root", "line").alias("root")).write.parquet(f"{folder}/crowds")
    crowd_blocks(spark.read.parquet(f"{folder}/crowds"), lines).write.parquet(f"{folder}/blocks")
    return groups.toDF("a", "b").union(links_between_groups(spark.read.parquet(f"{folder}/blocks")))


def crowd_blocks(crowds: DataFrame, lines: DataFrame) -> DataFrame:
    """The members of every crowd that is not one group yet, in blocks of about 256 lines.

    ``crowds`` has ``crowd``, ``line``, its ``outline`` and ``root``, the line's group so far;
    ``lines`` has each line's ``bytes``.  Returns ``crowd``, ``outside`` (false for the largest group),
    ``block`` and ``members``, an array of root, bytes and outline.
    """
    groups = crowds.groupBy("crowd", "root").agg(F.count("*").alias("n"))
    sizes = groups.groupBy("crowd").agg(F.max(F.struct("n", "root")).alias("largest"), F.sum("n").alias("n"))
    split = crowds.join(sizes.where("n > largest.n"), "crowd").withColumn("outside", F.col("root") != F.col("largest.root"))
    count = F.when(F.col("outside"), F.col("n") - F.col("largest.n")).otherwise(F.col("largest.n"))
    block = F.pmod(F.xxhash64("line"), F.ceil(count / BLOCK_LINES)).alias("block")
    members = split.select("crowd", "outside", block, "line", "root", "outline").join(lines, "line")
    return members.groupBy("crowd", "outside", "block").agg(F.collect_list(F.struct("root", "bytes", "outline")).alias("members"))


def links_between_groups(crowds: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the roots of groups with similar lines, given the crowds' blocks.

    Each block outside the largest group meets every block of its crowd once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other in zip(batch.column("ones"), batch.column("members")):
                found = similar_groups(*(x.values.flatten() for x in (one, other)))
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    ones = crowds.where("outside").select("crowd", F.col("block").alias("one"), F.col("members").alias("ones"))
    met = ones.join(crowds, "crowd").where("not outside or one <= block")
    return met.select("ones", "members").mapInArrow(run, "a bigint, b bigint").distinct()


def similar_groups(one: list[pa.Array], other: list[pa.Array]) -> np.ndarray:
    """The different roots that similar lines of two blocks have; a block is its lines' roots, bytes and outlines.

    Only lines whose outline may match one of another group are compared: few such pairs one
    by one; for many, the shingles that both blocks have are counted for all lines at once, a
    slab at a time.
    """
    (a, b), (outlines, others) = ((np.asarray(one[i])[:, None], np.asarray(other[i])[None]) for i in (0, 2))
    open_ = may_be_similar(outlines, others) & (a != b)
    if not open_.any():
        return np.zeros((0, 2), np.int64)
    if np.count_nonzero(open_) <= FEW_PAIRS:
        lines, others = one[1].to_pylist(), other[1].to_pylist()
        found = [(a[i, 0], b[0, j]) for i, j in np.argwhere(open_).tolist() if similarity(lines[i], others[j]) >= SIMILARITY]
        return np.unique(np.array(found, np.int64).reshape(-1, 2), axis=0)
    one, other = ([x.filter(pa.array(open_.any(axis=axis))) for x in side] for side, axis in ((one, 1), (other, 0)))
    sets = [shingles(x) for x in one[1].to_pylist() + other[1].to_pylist()]
    sizes, n = np.fromiter(map(len, sets), np.int64, len(sets)), len(one[1])
    flat, line = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    known = np.intersect1d(flat[line < n], flat[line >= n])
    order = np.argsort(flat, kind="stable")
    order = order[np.isin(flat[order], known)]
    line, code = line[order], np.searchsorted(known, flat[order])
    common = np.zeros((n, len(sets) - n), np.float32)
    for low in range(0, len(known), _SLAB):
        part = slice(*np.searchsorted(code, [low, low + _SLAB]))
        held = np.zeros((len(sets), _SLAB), np.float32)
        held[line[part], code[part] - low] = 1
        common += held[:n] @ held[n:].T
    near = common.astype(float) / (sizes[:n, None] + sizes[n:] - common) >= SIMILARITY
    a, b = np.nonzero(near)
    roots = np.stack([np.asarray(one[0])[a], np.asarray(other[0])[b]], 1)
    return np.unique(roots[roots[:, 0] != roots[:, 1]], axis=0)


def with_shared_keys(members: np.ndarray) -> np.ndarray:
    """The keys, lines and outlines of those rows of ``members`` whose key another row has too."""
    order = np.argsort(members[:, 0])
    keys = members[order, 0]
    same = np.flatnonzero(keys[1:] == keys[:-1])
    shared = np.zeros(len(keys), bool)
    shared[same] = shared[same + 1] = True
    return np.ascontiguousarray(members[order[shared]].T)


def distinct_members(rows: np.ndarray) -> np.ndarray:
    """Rows of keys, lines and outlines in order of key and line, each line once a key."""
    rows = rows[:, np.lexsort((rows[1], rows[0]))]
    return rows[:, np.concatenate([[True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)])]


def candidate_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of places in ascending ``keys`` to compare.

    Returns both places, and whether the pair ties a line to the first of a key with too
    many lines to compare in pairs.
    """
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.concatenate([starts, [len(keys)]]))
    first, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    at = np.arange(len(keys))
    later = at > first
    a, b, crowded = [first[later]], [at[later]], [size[later] > ALL_PAIRS_UP_TO]
    for back in range(1, ALL_PAIRS_UP_TO - 1):
        there = (at - first > back) & ((size <= ALL_PAIRS_UP_TO) | (back == 1))
        a.append(at[there] - back)
        b.append(at[there])
        crowded.append(np.zeros(len(b[-1]), bool))
    return np.concatenate(a), np.concatenate(b), np.concatenate(crowded)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each group of similar lines kept once, and ``lines_removed`` added.

    Lines end at a line feed.  Equal lines, and lines whose runs of five characters have a
    Jaccard similarity of 0.8 or more, form a group, closed over links; its first line by
    ``doc_id`` and place stays and the others go.  Blank lines, which are empty or hold only
    ASCII white space, always stay.  Every row stays, with an empty text if all its lines go; a
    null text stays null.  Rows equal in ``doc_id`` and text keep the same lines; null ids
    sort first.  All other columns are passed on.
    """
    spark = docs.sparkSession
    folder = workspace(spark, "repeated-lines")
    row_key = F.xxhash64("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches, _BLOCK):
            row, number, _, marks = _lines(table)
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [column(table, "doc_id").take(take), column(table, "row").take(take), pa.array(number.astype(np.int32)), pa.array(marks)],
                ["doc_id", "row", "number", "line"],
            )

    found = docs.select("doc_id", row_key.alias("row"), "text")
    found.mapInArrow(places, f"doc_id {kind}, row bigint, number int, line bigint").write.parquet(f"{folder}/places")
    found = spark.read.parquet(f"{folder}/places")
    place = F.struct("doc_id", "row", "number")
    first = found.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    roots = components(similar_lines(docs, found.count())).toDF("line", "root")
    linked = first.join(roots, "line")
    kept = linked.groupBy("root").agg(F.min("first").alias("kept"))
    repeated = linked.join(kept, "root").select("line", "kept").union(
        first.where("copies > 1").join(roots, "line", "left_anti").select("line", F.col("first").alias("kept"))
    )
    gone = found.join(repeated, "line").where(place != F.col("kept"))
    gone = gone.groupBy("row").agg(F.collect_set("number").alias("gone"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, numbers in enumerate(batch.column("gone").to_pylist()):
                if numbers:
                    drop = set(numbers)
                    texts[i] = "\n".join(x for n, x in enumerate(texts[i].split("\n")) if n not in drop)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, batch.schema.field("text").type) if name == "text" else batch.column(name) for name in batch.schema.names],
                batch.schema.names,
            )

    names = docs.columns
    packed = docs.select(row_key.alias("row"), "text", F.struct(*[F.col(f"`{c}`") for c in names if c != "text"]).alias("rest"))
    cleaned = packed.join(gone, "row", "left").select("text", "gone", "rest")
    cleaned = cleaned.mapInArrow(cut, cleaned.schema)
    others = [F.col("text") if c == "text" else F.col(f"rest.`{c}`").alias(c) for c in names if c != "lines_removed"]
    return cleaned.select(*others, F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))
