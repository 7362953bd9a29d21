"""Log-probability of texts under a word bigram model with deleted interpolation."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.llm.text import blocks, by_frequency, column, document_of, hash_order, mixed, pack, shares, unpack, words
from rentwise.sources.store import workspace

#: Stands for the end of a text, and for what comes before its first word; no word has a line feed.
END = "\n"
STEPS = 4
ROUNDS = 30


def _tokens(codes: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's words followed by the end token, and the offsets of the documents' tokens."""
    n = len(offsets) - 1
    return np.insert(codes, offsets[1:], end), offsets + np.arange(n + 1)


def _pairs(tokens: np.ndarray, hashes: np.ndarray, end: int) -> np.ndarray:
    """A 64-bit key for every token with the one before it."""
    before = np.concatenate([[end], tokens[:-1]])
    with np.errstate(over="ignore"):
        return mixed(hashes[before] * np.uint64(3) + mixed(hashes[tokens]), 1)


def _level(probability: np.ndarray) -> np.ndarray:
    """A probability's place on a logarithmic scale of ``STEPS`` steps an octave; 0 stands for zero."""
    with np.errstate(divide="ignore"):
        level = np.rint(-STEPS * np.log2(probability)) + 1
    return np.where(probability > 0, level, 0).astype(np.int32)


def mixture_weights(counts: np.ndarray, unseen: float) -> np.ndarray:
    """Weights of the bigram, unigram and uniform estimate for each context-frequency bucket.

    ``counts`` has rows of (bucket, bigram level, unigram level, tokens).  Expectation
    maximisation shares out each held-out token among the three estimates.  A bucket
    without tokens takes the unigram estimate; no weight but that of an unseen context's
    bigram is ever zero.
    """
    weights = np.tile([0.0, 0.9, 0.1], (66, 1))
    if not len(counts):
        return weights
    bucket, two, one, tokens = counts.T
    estimates = np.stack([np.where(x > 0, 2.0 ** (-(x - 1) / STEPS), 0) for x in (two, one)] + [np.full(len(two), unseen)], 1)
    seen = np.unique(bucket)
    weights[seen[seen > 0]] = [0.4, 0.5, 0.1]
    for _ in range(ROUNDS):
        shared = weights[bucket] * estimates
        shared *= (tokens / shared.sum(axis=1))[:, None]
        for k in range(3):
            total = np.bincount(bucket, shared[:, k], 66)
            weights[seen, k] = total[seen] + (0.01 if k else 0)
        weights[seen] /= weights[seen].sum(axis=1, keepdims=True)
    return weights


def log_probabilities(docs: DataFrame, training: Column) -> DataFrame:
    """Scores of every text under a model of those rows where ``training`` is true.

    A-Z count as a-z.  Tokens are what ASCII white space separates, then one end token.
    Returns ``doc_id``; ``n_tokens``; ``n_known``, tokens that occur in training;
    ``train_tokens``; ``base_score``, the sum of log10 of the unigram estimate with a half
    added to each count; ``score``, the same of the mixture of a bigram, a unigram and a
    uniform estimate.  The mixture's weights depend on how frequent the context is, and
    are learned on all training tokens, each held out from its own counts.

    Blocks of documents are written once as word numbers.  Their distinct words and word
    pairs, counted per block, meet by hash range, and the corpus counts return to the
    blocks; a frequent word costs one entry a block.  Null texts count as empty ones; with
    no training rows every token has the uniform estimate; repeated rows are scored each.
    """
    spark = docs.sparkSession
    folder = workspace(spark, "ngrams")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches):
            codes, offsets, vocabulary = words(column(table, "text"), lower=True)
            vocabulary = pa.concat_arrays([vocabulary, pa.array([END], vocabulary.type)])
            hashes, place = hash_order(vocabulary)
            tokens, offsets = _tokens(place[codes], offsets, int(place[-1]))
            ranked, back = by_frequency(tokens, len(hashes))
            body = pack(
                doc_id=column(table, "doc_id"), training=np.asarray(column(table, "training")).astype(np.uint8),
                lengths=np.diff(offsets).astype(np.int32), tokens=ranked, back=back, hashes=hashes, end=place[-1:],
            )
            yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().int >> 65]), pa.array([body], pa.binary())], ["block", "body"])

    def opened(body: bytes) -> dict:
        out = unpack(body)
        out["tokens"] = out.pop("back")[out["tokens"]]
        out["offsets"] = np.concatenate([[0], np.cumsum(out["lengths"])])
        out["used"] = np.repeat(out["training"], out["lengths"]).astype(bool)
        out["pairs"], out["pair"] = np.unique(_pairs(out["tokens"], out["hashes"], out["end"][0]), return_inverse=True)
        return out

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, body in zip(batch.column("block").to_pylist(), batch.column("body")):
                body = opened(body.as_py())
                one = np.bincount(body["tokens"][body["used"]], minlength=len(body["hashes"])).astype(np.uint32)
                two = np.bincount(body["pair"][body["used"]], minlength=len(body["pairs"])).astype(np.uint32)
                x, y = shares(body["hashes"], ranges), shares(body["pairs"], ranges)
                for i in range(ranges):
                    a, b = slice(x[i], x[i + 1]), slice(y[i], y[i + 1])
                    keys = pack(words=body["hashes"][a], word_counts=one[a], pairs=body["pairs"][b], pair_counts=two[b])
                    yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([i], pa.int32()), pa.array([keys], pa.binary())], ["block", "share", "keys"])

    def total(table: pa.Table) -> pa.Table:
        parts = [unpack(x) for x in table.column("keys").to_pylist()]
        answers, sums = [{} for _ in parts], []
        for keys, counts in (("words", "word_counts"), ("pairs", "pair_counts")):
            found, where = np.unique(np.concatenate([p[keys] for p in parts]), return_inverse=True)
            all_counts = np.bincount(where, np.concatenate([p[counts] for p in parts]), len(found)).astype(np.int64)
            sums += [int((all_counts > 0).sum()), int(all_counts.sum())]
            at = 0
            for part, answer in zip(parts, answers):
                answer[counts] = all_counts[where[at : at + len(part[keys])]]
                at += len(part[keys])
        first = np.arange(len(parts)) == 0
        return pa.table({
            "block": table.column("block"), "share": table.column("share"), "counts": pa.array([pack(**a) for a in answers], pa.binary()),
            "distinct": pa.array(np.where(first, sums[0], 0)), "tokens": pa.array(np.where(first, sums[1], 0)),
        })

    docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training")).mapInArrow(
        number, "block bigint, body binary"
    ).write.option("compression", "none").parquet(f"{folder}/blocks")
    stored = spark.read.parquet(f"{folder}/blocks")
    stored.mapInArrow(count, "block bigint, share int, keys binary").groupBy("share").applyInArrow(
        total, "block bigint, share int, counts binary, distinct bigint, tokens bigint"
    ).write.option("compression", "none").parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    distinct, trained = counts.agg(F.coalesce(F.sum("distinct"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    unseen = 1 / (distinct + 1)
    answers = counts.groupBy("block").agg(F.collect_list(F.struct("share", "counts")).alias("answers"))
    joined = stored.join(answers, "block").select("body", "answers")

    def counted(batch: pa.RecordBatch) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
        """Each block with its tokens' own counts, their contexts' and those of both together."""
        for body, answers in zip(batch.column("body"), batch.column("answers")):
            body = opened(body.as_py())
            parts = [unpack(x["counts"]) for x in sorted(answers.as_py(), key=lambda x: x["share"])]
            own = np.concatenate([p["word_counts"] for p in parts])[body["tokens"]]
            both = np.concatenate([p["pair_counts"] for p in parts])[body["pair"]]
            context = np.concatenate([own[-1:], own[:-1]])
            yield body, own, context, both

    def held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body, own, context, both in counted(batch):
                own, context, both = (x[body["used"]] - 1 for x in (own, context, both))
                bucket = np.frexp(context)[1]
                levels = _level(both / np.maximum(context, 1)), _level(own / max(trained - 1, 1))
                key, n = np.unique((bucket.astype(np.int64) * 4096 + levels[0]) * 4096 + levels[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body, own, context, both in counted(batch):
                share = weights[np.frexp(context)[1]]
                mixed_p = share[:, 0] * both / np.maximum(context, 1) + share[:, 1] * own / max(trained, 1) + share[:, 2] * unseen
                mixed_p = np.where(trained > 0, mixed_p, unseen)
                base = np.log10((own + 0.5) / (trained + 0.5 * (distinct + 1)))
                document = document_of(body["offsets"])
                add = lambda x: np.bincount(document, x, len(body["lengths"]))
                yield pa.RecordBatch.from_arrays(
                    [body["doc_id"], pa.array(body["lengths"].astype(np.int64)), pa.array(add(own > 0).astype(np.int64)),
                     pa.array(np.full(len(body["lengths"]), trained, np.int64)), pa.array(add(base)), pa.array(add(np.log10(mixed_p)))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    # At most one row for each bucket and pair of levels, however large the corpus.
    rows = joined.mapInArrow(held_out, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).collect()
    rows = np.array([(r.key >> 24, r.key >> 12 & 4095, r.key & 4095, r.n) for r in rows], np.int64).reshape(-1, 4)
    weights = mixture_weights(rows, unseen)
    return joined.mapInArrow(score, f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
