"""Conversations as training text: rendered, encoded, and with a mask of the tokens to learn from."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer

from rentwise.llm.bpe import load

#: A turn is its role between the first two marks, its text, and the last mark.
OPEN, SAYS, END = "[INST]", "[/INST]", "</s>"
#: A mark inside a role or text gets a backslash before its last character, and one more if it has some.
_MARK = re.compile(r"(\[/?INST|</s)(\\*)(?=[\]>])")
_ESCAPED = re.compile(r"(\[/?INST|</s)\\(\\*)(?=[\]>])")
_TURN = re.compile(re.escape(OPEN) + "(.*?)" + re.escape(SAYS) + "(.*?)" + re.escape(END), re.DOTALL)
PART_CHARS = 2_000_000


def escape(text: str) -> str:
    """``text`` without marks; ``unescape`` gives it back."""
    return _MARK.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@lru_cache(maxsize=1)
def chat_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer that takes each mark as one token of its own and all other text as ordinary text.

    The last one is kept, so that a worker process reads it once for all its tasks.
    """
    tokenizer = load(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.add_tokens([AddedToken(mark, normalized=False) for mark in (OPEN, SAYS, END)])
    return tokenizer


def _parts(batches: Iterator[pa.RecordBatch], learned: Sequence[str], longest: int) -> Iterator[tuple]:
    """Id, number, text and learned spans of each conversation, or of its parts if it is very long."""
    key, part, pieces, spans, size = None, 0, [], [], 0
    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if pieces and (conv_id != key or size >= longest):
                yield key, part, "".join(pieces), spans
                part, pieces, spans, size = part + 1 if conv_id == key else 0, [], [], 0
            key = conv_id
            head, body = OPEN + escape(role or "") + SAYS, escape(text or "")
            if role in learned:
                spans.append((size + len(head), size + len(head) + len(body)))
            pieces += [head, body, END]
            size += len(head) + len(body) + len(END)
    if pieces:
        yield key, part, "".join(pieces), spans


def token_mask(starts: np.ndarray, spans: Sequence[tuple[int, int]]) -> np.ndarray:
    """Which tokens, given by their ascending first characters, lie in one of the sorted ``spans``."""
    edges = np.searchsorted(starts, np.array(spans, np.int64).reshape(-1, 2))
    steps = np.zeros(len(starts) + 1, np.int64)
    np.add.at(steps, edges[:, 0], 1)
    np.add.at(steps, edges[:, 1], -1)
    return np.cumsum(steps[:-1]) > 0


def encode(tokenizer: Tokenizer, text: str, spans: Sequence[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of ``text`` and which of them lie in one of the sorted ``spans``.

    Texts are encoded one by one: a batch call would start threads beside those of Spark's
    tasks, and each of them keeps memory of its own.
    """
    found = tokenizer.encode(text, add_special_tokens=False)
    starts = np.fromiter((a for a, _ in found.offsets), np.int64, len(found))
    return np.array(found.ids, np.int32), token_mask(starts, spans)


def format_chats(
    conversations: DataFrame, tokenizer_file: str, learned: Sequence[str] = ("assistant",), part_chars: int = PART_CHARS
) -> DataFrame:
    """Each conversation as one text with its token ids and the mask of tokens to learn from.

    ``conversations`` holds one row a turn: ``conv_id``, ``turn``, ``role`` and ``text``.  Returns
    ``conv_id``, ``part``, ``formatted``, ``ids`` and ``loss``; ``loss`` is true for the tokens of
    what the ``learned`` roles say, without the marks around it.  A conversation is rendered
    whole and encoded once; the marks are tokens of their own, so no token reaches over the
    edge of a text.

    Turns follow ``turn``, then role and text if it repeats, nulls first; null roles and texts
    are empty, and turns without a ``conv_id`` form one conversation.  A conversation passes
    through one task as a stream.  If it has over ``part_chars`` characters, it comes in
    several rows, next to each other and numbered by ``part`` from 0, so its length does not
    matter for memory.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    key = conversations.schema["conv_id"].dataType
    schema = f"conv_id {key.simpleString()}, part int, formatted string, ids array<int>, loss array<boolean>"
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, held, size = chat_tokenizer(definition), [], 0

        def encoded() -> pa.RecordBatch:
            keys, parts, texts, spans = zip(*held)
            ids, loss = zip(*(encode(tokenizer, text, mine) for text, mine in zip(texts, spans)))
            columns = (keys, parts, texts, ids, loss)
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(columns, kinds)], schema=kinds)

        for row in _parts(batches, learned, part_chars):
            held.append(row)
            size += len(row[2])
            if size >= part_chars:
                yield encoded()
                held, size = [], 0
        if held:
            yield encoded()

    turns = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
    turns = turns.sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    return turns.mapInArrow(run, schema)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def learned_texts(ids: np.ndarray, loss: np.ndarray, tokenizer: Tokenizer) -> list[str]:
    """What the tokens under the mask say, one text for each unbroken run of them."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], loss, [False]]).astype(np.int8))).reshape(-1, 2)
    return [unescape(tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False)) for a, b in edges]
