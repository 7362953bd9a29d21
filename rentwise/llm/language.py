"""Language identification by cross-parsing against labelled text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.llm.text import blocks, column, document_of, words

SAMPLE_DOCUMENTS = 50
SAMPLE_CHARS = 30_000


class SuffixAutomaton:
    """All substrings of a text, as a table of transitions between states; state 0 is the empty one."""

    def __init__(self, text: np.ndarray, letters: int):
        """``text`` holds letter numbers from 1 to ``letters - 1``; the automaton has at most twice as many states."""
        steps, link, length, last = [{}], [-1], [0], 0
        for letter in text.tolist():
            now = len(steps)
            steps.append({})
            link.append(0)
            length.append(length[last] + 1)
            at = last
            while at >= 0 and letter not in steps[at]:
                steps[at][letter] = now
                at = link[at]
            if at >= 0:
                after = steps[at][letter]
                if length[after] == length[at] + 1:
                    link[now] = after
                else:
                    copy = len(steps)
                    steps.append(dict(steps[after]))
                    link.append(link[after])
                    length.append(length[at] + 1)
                    while at >= 0 and steps[at].get(letter) == after:
                        steps[at][letter] = copy
                        at = link[at]
                    link[after] = link[now] = copy
            last = now
        self.table = np.zeros((len(steps), letters), np.int32)
        for state, ways in enumerate(steps):
            if ways:
                self.table[state, list(ways)] = list(ways.values())

    def phrases(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Into how few phrases each word falls, each phrase the longest that the automaton has.

        The words lie one after another in ``text``, up to ``ends``; letter 0 is one that the
        automaton lacks, and a phrase of its own.  All words are parsed side by side.
        """
        starts = np.concatenate([[0], ends[:-1]])
        order = np.argsort(starts - ends, kind="stable")
        starts, sizes = starts[order], (ends - starts)[order]
        count, state = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int32)
        for place in range(int(sizes[0]) if len(sizes) else 0):
            open_ = int(np.searchsorted(-sizes, -place, "left"))
            letter = text[starts[:open_] + place]
            after = self.table[state[:open_], letter]
            stuck = after == 0
            count[:open_] += stuck & (state[:open_] > 0)
            again = self.table[0, letter]
            count[:open_] += stuck & (again == 0)
            state[:open_] = np.where(stuck, again, after)
        count += state > 0
        out = np.empty_like(count)
        out[order] = count
        return out


def letters_of(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words in lower case with a space before each, and where each word ends."""
    spaced = pc.binary_join_element_wise("", pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\p{L}\p{M}]+", ""), " ")
    text = "".join(spaced.to_pylist())
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), np.cumsum(np.asarray(pc.utf8_length(spaced)).astype(np.int64))


def learn(samples: dict[str, list[str]]) -> tuple[np.ndarray, dict[str, SuffixAutomaton]]:
    """The alphabet and an automaton of each language's distinct words, up to ``SAMPLE_CHARS`` letters."""
    texts = {}
    for language, sample in sorted(samples.items()):
        codes, _, vocabulary = words(pa.array(sample, pa.string()))
        text, ends = letters_of(vocabulary)
        fit = int(np.searchsorted(ends, SAMPLE_CHARS, "right"))
        texts[language] = text[: ends[max(fit, 1) - 1]] if len(ends) else text
    alphabet = np.unique(np.concatenate([np.zeros(0, np.uint32), *texts.values()]))
    return alphabet, {k: SuffixAutomaton(np.searchsorted(alphabet, t) + 1, len(alphabet) + 1) for k, t in texts.items()}


def predict(docs: DataFrame, labelled: Column, unknown: str = "und") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, learned from rows where ``labelled`` is true.

    For each value of ``lang``, a suffix automaton is built over the distinct words of up to
    50 labelled texts, at most 30,000 letters.  A text is parsed word by word into the
    longest phrases that a language's automaton knows; the language with the fewest phrases
    a letter wins, ties going to the first by name.  Equal words are parsed once a block.
    ``score`` compares the winner's phrases with the runner-up's: 0.5 for a tie, towards 1
    the fewer it needs.  A text that is null or has no letter, or with nothing to learn
    from, is ``unknown`` with score 0.  Repeated rows are predicted each.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    usable = docs.select("doc_id", "text", "lang").where(labelled & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.select("lang", "doc_id").withColumn("place", place).where(F.col("place") <= SAMPLE_DOCUMENTS)
    # At most 50 ids a language go to all tasks, and as many texts to the driver.
    samples: dict[str, list[str]] = {}
    for row in usable.join(F.broadcast(chosen), ["lang", "doc_id"], "left_semi").orderBy("doc_id", "text").collect():
        samples.setdefault(row.lang, []).append(row.text)
    alphabet, automata = learn(samples)
    model = spark.sparkContext.broadcast((alphabet, {k: a.table for k, a in automata.items()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet, tables = model.value
        names = pa.array([*tables, unknown], pa.string())
        for table in blocks(batches):
            text = column(table, "text")
            codes, offsets, vocabulary = words(text)
            points, ends = letters_of(vocabulary)
            at = np.minimum(np.searchsorted(alphabet, points), max(len(alphabet) - 1, 0))
            known = np.where(alphabet[at] == points, at + 1, 0) if len(alphabet) else np.zeros(len(points), np.int64)
            document, n = document_of(offsets), len(offsets) - 1
            phrases = np.full((len(tables) + 1, n), np.inf)
            for i, states in enumerate(tables.values()):
                automaton = SuffixAutomaton.__new__(SuffixAutomaton)
                automaton.table = states
                phrases[i] = np.bincount(document, automaton.phrases(known, ends)[codes], n)
            lettered = np.asarray(pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False))
            best = np.where(lettered & (len(tables) > 0), phrases.argmin(axis=0), len(tables))
            two = np.sort(phrases, axis=0)[:2]
            with np.errstate(invalid="ignore", divide="ignore"):
                score = 1 - two[0] / (two[0] + two[1]) if len(tables) > 1 else np.ones(n)
            score = np.where(best == len(tables), 0.0, score)
            yield pa.RecordBatch.from_arrays([column(table, "doc_id"), names.take(pa.array(best)), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
