"""Byte-pair encoding of whole corpora through a table of distinct words, and decoding."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentwise.llm.text import blocks, by_frequency, column, pack, unpack, words
from rentwise.sources.store import workspace

_WORDS_AT_ONCE, _WORDS_JOINED = 4_000, 20
_MARK = "\x01"
_IDS_AT_ONCE, _TEXTS_AT_ONCE = 1_000_000, 500
_LEVEL = 6


def encode_words(tokenizer: Tokenizer, vocabulary: pa.Array) -> pa.ListArray:
    """The ids of each word of ``vocabulary``, encoded on its own and without special tokens.

    Many words go to the tokenizer as one text, with a mark after each whose id shows where
    the word ends; words that may hold the mark themselves are encoded one by one.
    """
    mark = tokenizer.encode(_MARK, add_special_tokens=False).ids
    lengths, flat = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    for at in range(0, len(vocabulary), _WORDS_AT_ONCE):
        some = vocabulary.slice(at, _WORDS_AT_ONCE).to_pylist()
        runs = [some[i : i + _WORDS_JOINED] for i in range(0, len(some), _WORDS_JOINED)]
        found = tokenizer.encode_batch_fast([f" {_MARK} ".join([*run, ""]) for run in runs], add_special_tokens=False)
        for run, joined in zip(runs, found):
            ids = np.array(joined.ids, np.int32)
            ends = np.flatnonzero(ids == mark[0]) if len(mark) == 1 else ()
            if len(ends) == len(run):
                lengths.append(np.diff(ends, prepend=-1) - 1)
                flat.append(np.delete(ids, ends))
            else:
                alone = [x.ids for x in tokenizer.encode_batch_fast(run, add_special_tokens=False)]
                lengths.append(np.array([*map(len, alone)], np.int64))
                flat += [np.array(x, np.int32) for x in alone]
    ends = np.cumsum(np.concatenate([[0], *lengths])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(flat)))


@lru_cache(maxsize=2)
def shared(definition: str) -> Tokenizer:
    """The tokenizer of ``load``, read once in a worker process."""
    return load(definition)


def load(definition: str) -> Tokenizer:
    """A tokenizer from its JSON text, with truncation and padding off.

    It uses one thread, as each task has one core, unless ``TOKENIZERS_PARALLELISM`` is set.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def laid_out(word_ids: pa.ListArray, codes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Each document's ids: those of its words, given by ``codes``, in order."""
    taken = word_ids.take(pa.array(codes))
    ends = np.asarray(taken.offsets)[offsets]
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), taken.values)


def dealt(vocabulary: pa.Array, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words dealt into hash ranges: the range of each in ascending order, and which word it is.

    Words of a range are in alphabetical order, in which they pack best.
    """
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary.cast(pa.binary()).to_pylist()), np.uint64, len(vocabulary))
    sorted_words = np.asarray(pc.sort_indices(vocabulary)).astype(np.int64)
    share = (hashes % np.uint64(ranges)).astype(np.int64)[sorted_words]
    order = np.argsort(share, kind="stable")
    return share[order], sorted_words[order]


def encode(docs: DataFrame, tokenizer_file: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row, as the tokenizer encodes the whole text.

    With ``decoded``, the text that ``decode`` gives for the ids comes along.

    Words are what ASCII white space separates; the tokenizer drops white space and joins
    nothing across it, so a text's ids are those of its words in order.  Blocks of documents
    are written once as word numbers.  Their distinct words meet by hash range, where each
    word of the corpus is encoded once, and the ids return to the blocks and are laid out
    by position.  A frequent word costs one entry a block, so no word is a hot key.  Null
    and empty texts have no ids; repeated rows are encoded each; other columns are ignored.
    """
    spark = docs.sparkSession
    definition = _without_decoder(tokenizer_file) if decoded else Path(tokenizer_file).read_text(encoding="utf-8")
    folder = workspace(spark, "encode")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches):
            codes, offsets, vocabulary = words(column(table, "text"))
            share, order = dealt(vocabulary, ranges)
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order), dtype=np.int32)
            vocabulary, cuts = vocabulary.take(pa.array(order)), np.searchsorted(share, np.arange(ranges + 1))
            codes, back = by_frequency(place[codes], len(place))
            pieces = [
                {"share": i, "words": pack(_LEVEL, words=vocabulary.slice(a, b - a))}
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a
            ]
            body = pack(_LEVEL, doc_id=column(table, "doc_id"), lengths=np.diff(offsets).astype(np.int32), codes=codes, back=back)
            yield pa.RecordBatch.from_pylist(
                [{"block": uuid.uuid4().int >> 65, "body": body, "pieces": pieces}],
                pa.schema({"block": pa.int64(), "body": pa.binary(), "pieces": pa.list_(pa.struct({"share": pa.int32(), "words": pa.binary()}))}),
            )

    def encode_share(table: pa.Table) -> pa.Table:
        tokenizer = shared(definition)
        parts = [unpack(x)["words"] for x in table.column("words").to_pylist()]
        coded = pa.concat_arrays(parts).dictionary_encode()
        ids, at, answers = encode_words(tokenizer, coded.dictionary), 0, []
        for part in parts:
            mine = ids.take(coded.indices.slice(at, len(part)))
            counts = np.asarray(pc.list_value_length(mine)).astype(np.int32)
            answers.append(pack(_LEVEL, counts=counts, ids=np.asarray(mine.flatten()).astype(np.int32)))
            at += len(part)
        return pa.table({"block": table.column("block"), "share": table.column("share"), "ids": pa.array(answers, pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(definition) if decoded else None
        for batch in batches:
            for body, answers in zip(batch.column("body"), batch.column("answers")):
                body = unpack(body.as_py())
                answers = [unpack(x["ids"]) for x in sorted(answers.as_py() or [], key=lambda x: x["share"])]
                none = [np.zeros(0, np.int32)]
                ends = np.cumsum(np.concatenate([[0], *(x["counts"] for x in answers)]))
                flat = np.concatenate(none + [x["ids"] for x in answers])
                word_ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))
                offsets = np.concatenate([[0], np.cumsum(body["lengths"])])
                ids = laid_out(word_ids, body["back"][body["codes"]], offsets)
                for i in range(0, len(ids), _TEXTS_AT_ONCE):
                    part = ids.slice(i, _TEXTS_AT_ONCE)
                    columns = [body["doc_id"].slice(i, _TEXTS_AT_ONCE), part, *([joined_pieces(table, part)] if decoded else [])]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    shape = "block bigint, body binary, pieces array<struct<share:int,words:binary>>"
    # In buckets by block, so that the ids come to the blocks and these are not shuffled.
    name = f"encode_{uuid.uuid4().hex}"
    numbered = docs.select("doc_id", "text").mapInArrow(number, shape)
    numbered.write.format("parquet").option("compression", "none").option("path", folder).bucketBy(ranges, "block").saveAsTable(name)
    stored = spark.table(name)
    pieces = stored.select("block", F.explode("pieces").alias("piece")).select("block", "piece.share", "piece.words")
    answers = pieces.groupBy("share").applyInArrow(encode_share, "block bigint, share int, ids binary")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("share", "ids")).alias("answers"))
    joined = stored.select("block", "body").join(answers.hint("merge"), "block", "left").select("body", "answers")
    return joined.mapInArrow(lay_out, f"doc_id {kind}, ids array<int>" + (", decoded string" if decoded else ""))


def piece_table(definition: str) -> pa.Array:
    """The piece of every id; ids that no piece has are null."""
    tokenizer = load(definition)
    pieces = tokenizer.get_vocab(with_added_tokens=True)
    table = [None] * (max(pieces.values(), default=-1) + 1)
    for piece, i in pieces.items():
        table[i] = piece
    return pa.array(table, pa.string())


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that the tokenizer gives for ``ids``.

    Each id is joined to its piece in the tokenizer's table, which has one entry an id and
    goes to every task, and the pieces are joined by spaces, as a tokenizer without a
    decoder of its own does; one with a decoder is refused.  Ids without a piece are left
    out; null ids give a null text.
    """
    definition = _without_decoder(tokenizer_file)

    def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = max(1, batch.num_rows * _IDS_AT_ONCE // max(len(batch.column("ids").flatten()), 1))
        return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(definition)
        for batch in (part for whole in batches for part in parts(whole)):
            kept = [n for n in batch.schema.names if n != "decoded"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), joined_pieces(table, batch.column("ids"))], [*kept, "decoded"])

    kept = encoded.drop("decoded")
    schema = kept.withColumn("decoded", F.lit(None).cast("string")).schema
    return kept.mapInArrow(run, schema)


def _without_decoder(tokenizer_file: str) -> str:
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if json.loads(definition).get("decoder"):
        raise ValueError("decoding is defined for tokenizers without a decoder")
    return definition


def joined_pieces(table: pa.Array, ids: pa.ListArray) -> pa.Array:
    """The pieces that ``table`` has for each list of ids, joined by spaces."""
    values = ids.flatten()
    pieces = table.take(pc.if_else(pc.less(values, len(table)), values, pa.scalar(None, values.type)))
    ends = np.concatenate([[0], np.cumsum(np.asarray(pc.fill_null(pc.list_value_length(ids), 0)))])
    if pieces.null_count:
        ends = np.concatenate([[0], np.cumsum(np.asarray(pieces.is_valid()))])[ends]
        pieces = pieces.drop_null()
    lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pieces)
    return pc.if_else(ids.is_valid(), pc.binary_join(lists, " "), pa.scalar(None, pa.string()))


class Memo:
    """Ids of words met before in this worker process, so that later blocks encode only new words."""

    limit = 1_500_000
    kept: dict[int, "Memo"] = {}

    def __init__(self, definition: str):
        self.tokenizer = load(definition)
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    @classmethod
    def of(cls, definition: str) -> "Memo":
        key = hash(definition)
        if key not in cls.kept:
            cls.kept[key] = cls(definition)
        return cls.kept[key]

    def encode(self, vocabulary: pa.Array) -> pa.ListArray:
        """The ids of each of these distinct words."""
        vocabulary = vocabulary.cast(pa.string())
        if len(self.words) > self.limit:
            self.words, self.ids = self.words[:0], self.ids[:0]
        known = pc.index_in(vocabulary, value_set=self.words)
        missing = np.asarray(known.is_null())
        places = np.array(known.fill_null(0))
        places[missing] = len(self.words) + np.arange(missing.sum())
        new = vocabulary.filter(pa.array(missing))
        self.ids = pa.concat_arrays([self.ids, encode_words(self.tokenizer, new)])
        self.words = pa.concat_arrays([self.words, new])
        return self.ids.take(pa.array(places))
