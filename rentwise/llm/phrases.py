"""Phrases whose words stand together more often than apart, per language of a corpus."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.llm.text import blocks, by_frequency, column, mixed, pack, unpack, words
from rentwise.sources.store import workspace

#: Characters that no phrase goes across, next to the ends of texts.
STOPS = r"[.,;:!?\x0A-\x0D]+"
STOP = "."
_BASE = 0x9E3779B97F4A7C15
#: Length of fingerprints, and about how many phrases meet in one piece of work.
BITS, SHARE_PHRASES = 48, 2_000_000
RANKED_PARTS = 256


def _hashes(values: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, values.to_pylist()), np.uint64, len(values))


def _coded(table: pa.Table) -> tuple[dict, dict[str, int]]:
    """A block of documents as word numbers, with a stop between pieces, and the words of each language."""
    texts = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(column(table, "text"), "")), STOPS, f" {STOP} ")
    codes, offsets, vocabulary = words(pc.binary_join_element_wise(texts, STOP, " "))
    codes, back = by_frequency(codes, len(vocabulary))
    vocabulary = vocabulary.take(pa.array(back))
    langs = pc.fill_null(column(table, "lang"), "und").dictionary_encode()
    lang = np.repeat(np.asarray(langs.indices).astype(np.int32), np.diff(offsets))
    counts = np.bincount(lang[codes != pc.index(vocabulary, STOP).as_py()], minlength=len(langs.dictionary))
    return {"codes": codes, "lang": lang, "vocabulary": vocabulary, "langs": langs.dictionary}, dict(zip(langs.dictionary.to_pylist(), counts.tolist()))


def window_hashes(word_hashes: np.ndarray, longest: int) -> list[np.ndarray]:
    """For every length up to ``longest``, the polynomial hash modulo 2^64 of each run of so many words.

    With S the running sum of ``hash * base^position``, a run's hash is the difference of S
    at its ends, divided by the power at its start.
    """
    n = len(word_hashes)
    with np.errstate(over="ignore"):
        power, inverse = (np.cumprod(np.full(n, b % 2**64, np.uint64)) for b in (_BASE, pow(_BASE, -1, 2**64)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word_hashes * power)])
        return [(sums[size:] - sums[: n + 1 - size]) * inverse[: n + 1 - size] for size in range(1, min(longest, n) + 1)]


def fingerprints(body: dict, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, where phrases of a block stand, and a 48-bit fingerprint of each with its language."""
    codes = body["codes"]
    stops = np.flatnonzero(codes == pc.index(body["vocabulary"], STOP).as_py())
    room = stops[np.searchsorted(stops, np.arange(len(codes)))] - np.arange(len(codes))
    salt = _hashes(body["langs"])[body["lang"]]
    for size, hashes in enumerate(window_hashes(_hashes(body["vocabulary"])[codes], longest), 1):
        places = np.flatnonzero(room[: len(hashes)] >= size)
        yield size, places, mixed(hashes[places] ^ salt[places], size) >> np.uint64(64 - BITS)


class Shares:
    """Equal ranges of fingerprints; a share's fingerprints are stored as bytes, counted from its start."""

    def __init__(self, count: int):
        self.size = -(-(2**BITS) // count)
        self.width = -(-(self.size - 1).bit_length() // 8)

    def cut(self, marks: np.ndarray) -> Iterator[tuple[int, slice, bytes]]:
        """Each share that ascending ``marks`` reach into, with their places and their bytes."""
        share, rest = np.divmod(marks, np.uint64(self.size))
        starts = np.flatnonzero(np.concatenate([[True], share[1:] != share[:-1]])) if len(marks) else marks
        for a, b in zip(starts, np.append(starts[1:], len(marks))):
            yield int(share[a]), slice(a, b), rest[a:b].view(np.uint8).reshape(-1, 8)[:, : self.width].tobytes()

    def read(self, share: np.ndarray, stored: list[bytes]) -> np.ndarray:
        """The fingerprints of several stored pieces, one after the other."""
        flat = np.frombuffer(b"".join(stored), np.uint8).reshape(-1, self.width)
        full = np.zeros((len(flat), 8), np.uint8)
        full[:, : self.width] = flat
        first = share.astype(np.uint64) * np.uint64(self.size)
        return full.view(np.uint64).ravel() + np.repeat(first, [len(x) // self.width for x in stored])


def frequent(pieces: pa.Table, shares: Shares, least: int) -> pa.Table:
    """Of each block's fingerprints in a share, those whose counts in all blocks add up to ``least``."""
    stored = pieces.column("marks").to_pylist()
    marks = shares.read(np.asarray(pieces.column("share")), stored)
    counts = np.frombuffer(b"".join(pieces.column("counts").to_pylist()), np.uint8)
    order = np.argsort(marks)
    starts = np.flatnonzero(np.concatenate([[True], marks[order][1:] != marks[order][:-1]]))
    enough = np.add.reduceat(counts[order], starts, dtype=np.int64) >= least
    chosen = np.empty(len(marks), bool)
    chosen[order] = np.repeat(enough, np.diff(np.append(starts, len(marks))))
    ends = np.cumsum([0, *(len(x) // shares.width for x in stored)])
    kept = [np.frombuffer(x, np.uint8).reshape(-1, shares.width)[chosen[a:b]].tobytes() for x, a, b in zip(stored, ends, ends[1:])]
    return pa.table([pieces.column("block"), pieces.column("share"), pa.array(kept, pa.binary())], ["block", "share", "marks"])


def spelled_out(pointers: pa.Table, stored: pa.Table, shares: Shares, longest: int) -> pa.Table:
    """Language, text, words and count of the phrases of a block whose fingerprints are frequent.

    Phrases that share a fingerprint but differ in a word or their language are kept apart.
    """
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("count", pa.int64())])
    if not len(pointers) or not len(stored):
        return schema.empty_table()
    wanted = np.sort(shares.read(np.asarray(pointers.column("share")), pointers.column("marks").to_pylist()))
    body, parts = unpack(stored.column("body")[0].as_py()), [schema.empty_table()]
    codes, lang = body["codes"], body["lang"]
    for size, places, marks in fingerprints(body, longest):
        known = wanted[np.minimum(np.searchsorted(wanted, marks), len(wanted) - 1)] == marks if len(wanted) else np.zeros(len(marks), bool)
        places, marks = places[known], marks[known]
        if not len(places):
            continue
        order = np.argsort(marks)
        places, marks = places[order], marks[order]
        new = (marks[1:] != marks[:-1]) | (lang[places[1:]] != lang[places[:-1]])
        for k in range(size):
            new |= codes[places[1:] + k] != codes[places[:-1] + k]
        starts = np.flatnonzero(np.concatenate([[True], new]))
        count, first = np.diff(np.append(starts, len(places))), places[starts]
        text = [body["vocabulary"].take(pa.array(codes[first + k])) for k in range(size)]
        columns = [body["langs"].take(pa.array(lang[first])), pc.binary_join_element_wise(*text, " "), np.full(len(first), size, np.int32), count]
        parts.append(pa.table([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], schema=schema))
    return pa.concat_tables(parts)


def phrase_counts(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``longest`` words that occurs ``least`` times, and the words of each language.

    Blocks of documents are stored as word numbers.  All their phrases are hashed, and the
    fingerprints meet in ranges, with their counts and the block that each points to.  The
    number of ranges grows with the corpus, so a range stays small.  Only frequent
    fingerprints go back to the blocks, where their phrases are found again and spelled out;
    adding up the texts tells apart phrases whose fingerprints collide.
    """
    spark, folder = docs.sparkSession, workspace(docs.sparkSession, "phrases")

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = pa.schema([("block", pa.int64()), ("body", pa.binary()), ("totals", pa.map_(pa.string(), pa.int64()))])
        for table in blocks(batches):
            body, totals = _coded(table)
            yield pa.RecordBatch.from_pylist([{"block": uuid.uuid4().int >> 65, "body": pack(**body), "totals": list(totals.items())}], shape)

    text = docs.select(F.col("text").cast("string"), F.col("lang").cast("string"))
    text.mapInArrow(store, "block bigint, body binary, totals map<string,bigint>").write.option("compression", "none").parquet(f"{folder}/blocks")
    stored = spark.read.parquet(f"{folder}/blocks")
    totals = stored.select(F.explode("totals").alias("lang", "n")).groupBy("lang").agg(F.sum("n").alias("n"))
    shares = Shares(1 + (totals.agg(F.sum("n")).first()[0] or 0) * longest // SHARE_PHRASES)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, body in zip(batch.column("block").to_pylist(), batch.column("body")):
                found = [marks for _, _, marks in fingerprints(unpack(body.as_py()), longest)]
                marks, counts = np.unique(np.concatenate(found), return_counts=True)
                counts = np.minimum(counts, 255).astype(np.uint8)
                rows = [(block, share, stored, counts[at].tobytes()) for share, at, stored in shares.cut(marks)]
                for i in range(0, len(rows), 10_000):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows[i : i + 10_000])], ["block", "share", "marks", "counts"])

    pieces = stored.select("block", "body").mapInArrow(hashed, "block bigint, share bigint, marks binary, counts binary")
    pointers = pieces.groupBy("share").applyInArrow(lambda t: frequent(t, shares, least), "block bigint, share bigint, marks binary")
    spelled = pointers.groupBy("block").cogroup(stored.select("block", "body").groupBy("block")).applyInArrow(
        lambda mine, block: spelled_out(mine, block, shares, longest), "lang string, phrase string, words int, count bigint"
    )
    counts = spelled.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    counts.write.parquet(f"{folder}/counts")
    return spark.read.parquet(f"{folder}/counts"), totals


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language, by how firmly their words hold together.

    Texts are lower-cased (A to Z) and cut into pieces at punctuation and line ends; words
    are what spaces and tabs separate.  A phrase that occurs ``a`` times, ``least`` or more, is
    cut in two at the place where its parts, with ``l`` and ``r`` occurrences, hold together
    least; its score is 1,000,000 a² / (l r), rounded down.  Phrases go that stand inside a
    longer frequent one in at least ``share`` percent of their occurrences.  Ties go to the
    more frequent phrase, then to the first in byte order.  ``least`` is 255 at most.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``.  Null texts are empty, a null language is ``und``, repeated rows
    count each, and other columns are ignored.
    """
    if least > 255:
        raise ValueError("least is 255 at most")
    counts, totals = phrase_counts(docs, longest, least)
    split = F.split("phrase", " ")

    def part(start, length):
        return F.array_join(F.slice(split, start, length), " ")

    phrases = counts.where("words > 1").withColumnRenamed("count", "a")
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("words") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    score = F.call_function("div", a * a * F.lit(1_000_000), l * r)
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where("words > 2").withColumn("size", F.explode(F.expr("sequence(2, words - 1)")))
    inner = inner.withColumn("start", F.explode(F.expr("sequence(1, words - size + 1)")))
    inner = inner.select("lang", part(F.col("start"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(inner, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * share, F.lit(True)))

    # A language may hold most phrases: the first ones of each of its parts are ranked, then those together.
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)).alias("part"))
    for keys in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
