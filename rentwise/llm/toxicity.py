"""Toxicity of texts by a bidirectional gated recurrent network with attention pooling.

The network reads windows of words.  A word enters as its own vector, if training knows
it, beside the mean of its character n-grams' vectors, which also covers unknown forms.
Everything is trained here in numpy.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.llm.text import blocks, column, document_of, mixed, words

WINDOW, STRIDE = 32, 16
TOXIC_SAMPLE, CLEAN_SAMPLE = 400, 1500
SCORED_BYTES = 3_000_000
CLEAN_WINDOWS = 24_000
HIDDEN, WORD_SIZE, GRAM_SIZE = 8, 8, 12
GRAMS = (3, 4, 5)
SLOTS = 1 << 18
LEAST_SHARE = 1 / 60
ROUNDS, BATCH, RATE, DECAY = 2, 256, 0.01, 0.02
LEAST_STEPS = 80  # in each of the rounds; few windows are passed over several times
THRESHOLD = 0.3
_EDGES = ".,;:!?\"'()[]{}<>*#$%&|-_"


def grams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of distinct words: a key for each word, the keys of its character n-grams, and their offsets.

    Letter case and punctuation at a word's ends don't count; n-grams include both edges.
    """
    bare = pc.utf8_lower(pc.ascii_trim(vocabulary, characters=_EDGES))
    edged = pc.binary_join_element_wise("<", bare, ">", "")
    text = np.frombuffer("".join(edged.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ends = np.cumsum(np.asarray(pc.utf8_length(edged)).astype(np.int64))
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    left = np.repeat(ends, ends - starts) - np.arange(len(text))
    rolled, keys = text.copy(), np.zeros((len(text), len(GRAMS)), np.uint64)
    with np.errstate(over="ignore"):
        for n in range(2, max(GRAMS) + 1):
            rolled[: len(text) - n + 1] = rolled[: len(text) - n + 1] * np.uint64(0x100000001B3) + text[n - 1 :]
            if n in GRAMS:
                keys[:, GRAMS.index(n)] = mixed(rolled, n)
        there = left[:, None] >= np.array(GRAMS)
        whole = np.add.reduceat(mixed(text + (left.astype(np.uint64) << np.uint64(32))), starts) if len(starts) else text
    counts = np.concatenate([[0], np.cumsum(there.sum(axis=1))])
    return mixed(whole), keys[there], counts[np.concatenate([starts, [len(text)]])]


class Table:
    """Keys known from training, each with a row of a vector table; row 0 is for all others."""

    def __init__(self, keys: np.ndarray, texts: np.ndarray, least: float):
        """Keep the keys that ``least`` texts have, given the number of texts for each key's occurrence."""
        known, place = np.unique(keys, return_inverse=True)
        counts = np.bincount(place, texts, len(known))
        known = known[counts >= least][np.argsort(counts[counts >= least], kind="stable")]
        self.keys, self.rows = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32)
        slot = (known >> np.uint64(46)).astype(np.int64)
        self.keys[slot], self.rows[slot] = known, np.arange(1, len(known) + 1)
        self.size = len(known) + 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        slot = (keys >> np.uint64(46)).astype(np.int64)
        return np.where(self.keys[slot] == keys, self.rows[slot], 0)


def windows(codes: np.ndarray, offsets: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows of each text's words, the last one padded, and each window's text."""
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
    place = start[:, None] + np.arange(WINDOW)
    inside = place < lengths[text][:, None]
    at = np.where(inside, offsets[:-1][text][:, None] + place, 0)
    return np.where(inside, codes[at] if len(codes) else pad, pad), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sums(values: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(rows, values[:, k], size) for k in range(values.shape[1])], 1)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every span in a row."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))


def _telling(keys: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """For each word, how much more often toxic texts than clean ones have one of its n-grams.

    ``toxic`` and ``clean`` are the shares of texts with each word.
    """
    sizes = np.diff(offsets)
    _, place = np.unique(keys, return_inverse=True)
    more = np.minimum(np.bincount(place, np.repeat(toxic, sizes)), 1) - 3 * np.bincount(place, np.repeat(clean, sizes))
    out = toxic - 3 * clean
    out[sizes > 0] = np.maximum.reduceat(more[place], offsets[:-1][sizes > 0]) if len(keys) else 0
    return out


@dataclass
class Network:
    """The trained tables and weights; ``weights`` maps a name to its array."""

    word_table: Table
    gram_table: Table
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, words_: Table, grams_: Table, seed: int = 7) -> "Network":
        """A network before training, for these words and n-grams."""
        random, h, x = np.random.default_rng(seed), HIDDEN, WORD_SIZE + GRAM_SIZE
        normal = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
        weights = {
            "words": normal(words_.size, WORD_SIZE, scale=0.1), "grams": normal(grams_.size, GRAM_SIZE, scale=0.1),
            "input": normal(2, x, 3 * h, scale=x**-0.5), "state": normal(2, h, 3 * h, scale=h**-0.5), "bias": np.zeros((2, 1, 3 * h), np.float32),
            "attend": normal(2 * h, scale=0.1), "out": normal(2 * h, scale=h**-0.5), "shift": np.zeros(1, np.float32),
        }
        weights["words"][0] = weights["grams"][0] = 0
        return cls(words_, grams_, weights)

    def inputs(self, word_rows: np.ndarray, gram_rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The vector of each word: its own beside its n-grams' scaled sum; one of zeros is added for padding."""
        parts = self.weights["grams"][gram_rows]
        sizes = np.diff(offsets)
        total = np.zeros((len(sizes), GRAM_SIZE), np.float32)
        if len(parts):
            total[sizes > 0] = np.add.reduceat(parts, offsets[:-1][sizes > 0])
        total /= np.sqrt(np.maximum(sizes, 1))[:, None]
        return np.concatenate([np.concatenate([self.weights["words"][word_rows], total], 1), np.zeros((1, WORD_SIZE + GRAM_SIZE), np.float32)]).astype(np.float32)

    def forward(self, projected: np.ndarray, index: np.ndarray, keep: list | None = None) -> tuple:
        """Each window's probability, from words' vectors already multiplied with the input weights.

        ``projected`` holds them per direction, the last row being the padding's.
        """
        w, h, n = self.weights, HIDDEN, len(index)
        full = (index < projected.shape[1] - 1).astype(np.float32)
        state, states = np.zeros((2, n, h), np.float32), np.empty((WINDOW, n, 2 * h), np.float32)
        for step in range(WINDOW):
            back = WINDOW - 1 - step
            x = np.stack([projected[0][index[:, step]], projected[1][index[:, back]]])
            s = state @ w["state"]
            gates = _sigmoid(x[..., : 2 * h] + s[..., : 2 * h])
            z, r = gates[..., :h], gates[..., h:]
            new = np.tanh(x[..., 2 * h :] + r * s[..., 2 * h :])
            on = np.stack([full[:, step], full[:, back]])[..., None]
            if keep is not None:
                keep.append((state, z, r, new, s[..., 2 * h :], on))
            state = on * (new + z * (state - new)) + (1 - on) * state
            states[step, :, :h], states[back, :, h:] = state[0], state[1]
        attention = np.exp(np.clip(states @ w["attend"], -30, 30)) * full.T
        attention /= np.maximum(attention.sum(axis=0), 1e-9)
        pooled = np.einsum("tn,tnh->nh", attention, states)
        return _sigmoid(pooled @ w["out"] + w["shift"]), pooled, attention, states

    def gradients(self, inputs: np.ndarray, index: np.ndarray, label: np.ndarray) -> tuple[dict, np.ndarray]:
        """Of the mean log loss: by weight name, and by word vector."""
        w, h, n = self.weights, HIDDEN, len(index)
        keep: list = []
        p, pooled, attention, states = self.forward(inputs @ w["input"] + w["bias"], index, keep)
        error = ((p - label) / n).astype(np.float32)
        grads = {"out": error @ pooled, "shift": error.sum(keepdims=True)}
        d_pooled = error[:, None] * w["out"]
        d_score = attention * (np.einsum("tnh,nh->tn", states, d_pooled) - (pooled * d_pooled).sum(1))
        grads["attend"] = np.einsum("tn,tnh->h", d_score, states)
        d_states = attention[..., None] * d_pooled + d_score[..., None] * w["attend"]
        grads |= {"state": np.zeros_like(w["state"])}
        d_x = np.empty((2, WINDOW, n, 3 * h), np.float32)
        d_state = np.zeros((2, n, h), np.float32)
        for step in reversed(range(WINDOW)):
            back = WINDOW - 1 - step
            before, z, r, new, s, on = keep[step]
            d_state = d_state + np.stack([d_states[step, :, :h], d_states[back, :, h:]])
            d = d_state * on
            d_new = d * (1 - z) * (1 - new * new)
            d_gates = np.concatenate([d * (before - new) * z * (1 - z), d_new * s * r * (1 - r)], -1)
            d_x[0, step], d_x[1, back] = np.concatenate([d_gates, d_new], -1)
            d_s = np.concatenate([d_gates, d_new * r], -1)
            grads["state"] += before.transpose(0, 2, 1) @ d_s
            d_state = d * z + d_state * (1 - on) + d_s @ w["state"].transpose(0, 2, 1)
        grads["bias"] = d_x.sum(axis=(1, 2))[:, None]
        flat, rows = d_x.reshape(2, -1, 3 * h), index.T.ravel()
        by_word = np.stack([_sums(flat[k], rows, len(inputs)) for k in (0, 1)]).astype(np.float32)
        grads["input"] = inputs.T @ by_word
        return grads, (by_word @ w["input"].transpose(0, 2, 1)).sum(axis=0)[:-1]


def train(texts: pa.Array, labels: np.ndarray, seed: int = 7) -> Network:
    """A network fitted to texts labelled 0 or 1.

    All windows of positive texts take part, and a sample of the others'.  Labels hold for
    texts, while the network sees windows.  So a positive text stands only by its most
    telling windows: at first those with n-grams that more positive than clean
    texts have, from the second round on those that score 0.9 times as high as its best.
    """
    codes, offsets, vocabulary = words(texts)
    word_keys, gram_keys, gram_offsets = grams(vocabulary)
    text_of, of_text = np.divmod(np.unique(document_of(offsets) * len(vocabulary) + codes), max(len(vocabulary), 1))
    in_toxic, in_clean = (np.bincount(of_text[labels[text_of] == y], minlength=len(vocabulary)) for y in (1, 0))
    in_texts = in_toxic + in_clean
    telling = np.append(_telling(gram_keys, gram_offsets, in_toxic / labels.sum(), in_clean / (labels == 0).sum()), -np.inf)
    least = max(3, LEAST_SHARE * len(texts))
    known = Table(word_keys, in_texts, least), Table(gram_keys, np.repeat(in_texts, np.diff(gram_offsets)), least)
    network = Network.new(*known, seed)
    index, text = windows(codes, offsets, len(vocabulary))
    random = np.random.default_rng(seed)
    clean = random.permutation(np.flatnonzero(labels[text] == 0))[:CLEAN_WINDOWS]
    chosen = np.sort(np.concatenate([clean, np.flatnonzero(labels[text] == 1)]))
    index, text = index[chosen], text[chosen]
    label = labels[text].astype(np.float32)
    word_rows, gram_rows = network.word_table.find(word_keys), network.gram_table.find(gram_keys)
    sizes, p = np.diff(gram_offsets), telling[index].max(axis=1)
    first = {k: np.zeros_like(v) for k, v in network.weights.items()}
    second, step = {k: np.zeros_like(v) for k, v in network.weights.items()}, 0
    for number in range(ROUNDS):
        if number:
            p = scores(network, word_rows, gram_rows, gram_offsets, index)
        best = np.full(len(labels), -np.inf)
        np.maximum.at(best, text, p)
        chosen = np.flatnonzero((label == 0) | (p > 0) & (p >= (0.9 if number else 0.5) * best[text]))
        passes = -(-LEAST_STEPS * BATCH // max(len(chosen), 1))
        order = np.concatenate([random.permutation(chosen) for _ in range(passes)])
        for at in range(0, len(order), BATCH):
            batch = order[at : at + BATCH]
            used, local = np.unique(index[batch], return_inverse=True)
            padded = len(used) > 0 and used[-1] == len(vocabulary)
            used = used[:-1] if padded else used
            spread = _spread(gram_offsets[used], sizes[used])
            ends = np.concatenate([[0], np.cumsum(sizes[used])])
            inputs = network.inputs(word_rows[used], gram_rows[spread], ends)
            grads, by_word = network.gradients(inputs, local.reshape(len(batch), WINDOW), label[batch])
            grads["words"] = _sums(by_word[:, :WORD_SIZE], word_rows[used], network.word_table.size)
            shared = by_word[:, WORD_SIZE:] / np.sqrt(np.maximum(sizes[used], 1))[:, None]
            grads["grams"] = _sums(np.repeat(shared, sizes[used], axis=0), gram_rows[spread], network.gram_table.size)
            grads["words"][0] = grads["grams"][0] = 0
            step += 1
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                if k in ("words", "grams"):
                    network.weights[k] *= 1 - DECAY
                network.weights[k] -= (RATE * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return network


def scores(network: Network, word_rows: np.ndarray, gram_rows: np.ndarray, gram_offsets: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The probability of every window of word numbers."""
    projected = network.inputs(word_rows, gram_rows, gram_offsets) @ network.weights["input"] + network.weights["bias"]
    parts = [network.forward(projected, index[at : at + 2048])[0] for at in range(0, len(index), 2048)]
    return np.concatenate([np.zeros(0, np.float32), *parts])


def labelled_sample(docs: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """``text`` and ``toxic`` of up to 400 toxic and 1,500 clean documents, chosen by a hash of ``doc_id``, in one part."""
    known = labels.where(training & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [known.where(F.col("toxic") == y).orderBy(*order).limit(n) for y, n in enumerate((CLEAN_SAMPLE, TOXIC_SAMPLE))]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    return rows.repartition(1).sortWithinPartitions("doc_id", "text").select("text", "toxic")


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pickled network that a sample's one part gives, or nothing without both classes."""
    held = list(batches)
    if held:
        sample = pa.Table.from_batches(held)
        known = np.asarray(column(sample, "toxic")).astype(np.int64)
        if len(np.unique(known)) == 2:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(column(sample, "text"), known))], pa.binary())], ["network"])


def fitted(docs: DataFrame, labels: DataFrame, training: Column) -> Broadcast:
    """A network that learned from a sample of the labelled documents, sent to all tasks; None without both classes.

    It learns in a task, since that takes several hundred megabytes; only the network passes through the driver.
    """
    found = labelled_sample(docs, labels, training).mapInArrow(_trained, "network binary").collect()
    return docs.sparkSession.sparkContext.broadcast(pickle.loads(found[0].network) if found else None)


def text_scores(network: Network | None, texts: pa.Array) -> np.ndarray:
    """The score of each text's highest window; 0 without words or without a network."""
    codes, offsets, vocabulary = words(texts)
    score = np.zeros(len(offsets) - 1)
    if network and len(codes):
        word_keys, gram_keys, gram_offsets = grams(vocabulary)
        index, text = windows(codes, offsets, len(vocabulary))
        p = scores(network, network.word_table.find(word_keys), network.gram_table.find(gram_keys), gram_offsets, index)
        np.maximum.at(score, text, p.astype(np.float64))
    return score


def without_toxic(docs: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """The rows of ``docs``, whole, that ``score_documents`` doesn't predict toxic.

    Each row is judged by its own text where it is scored, so rows without an id or with a
    repeated one are kept or dropped on their own, and no text is shuffled.
    """
    model = fitted(docs, labels, training)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches, SCORED_BYTES):
            clean = text_scores(model.value, column(table, "text")) < THRESHOLD
            yield from table.filter(pa.array(clean)).to_batches()

    return docs.mapInArrow(run, docs.schema)


def score_documents(docs: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` for every row of ``docs``.

    The network learns from a bounded sample of the rows of ``labels`` (``doc_id``,
    ``toxic``) for which ``training`` is true.  All windows of 32 words, 16 apart, are
    scored, and a text's score is its highest window's; it is predicted toxic from 0.3 on.
    Texts that are null or have no words score 0.  Without labels of both classes all
    texts score 0.  Repeated rows are scored each; a repeated label counts once, as toxic
    if any of its rows says so; other labels than 0 and 1 are ignored.
    """
    model, kind = fitted(docs, labels, training), docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches, SCORED_BYTES):
            score = text_scores(model.value, column(table, "text"))
            yield pa.RecordBatch.from_arrays(
                [column(table, "doc_id"), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")
