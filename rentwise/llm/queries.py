"""The corpus operators applied to stored tables: ``documents``, ``labels``, ``benchmark``, ``embeddings``.

Each function takes a session and the folder of the tables and returns one row per
document (or pair, or search result) with values that are easy to compare: long outputs
such as texts, spans and ids appear as counts and digests.  Rows whose ``doc_id`` has the
held-out remainder of a checksum are kept from training, so that results on them show how
well a model does on new text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentwise.llm import bpe, chat, decontamination, language, lines, negatives, ngrams, phrases, search, secrets, simhash, token_files, toxicity
from rentwise.sources.store import workspace
from rentwise.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file() -> str:
    """The tokenizer's definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fold(count: int) -> Column:
    """Which of ``count`` parts a document belongs to, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity from 0 to 1, and whether it is judged toxic."""
    docs, labels = _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels")
    scored = toxicity.score_documents(docs, labels, fold(4) != 2)
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def run_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts of the common kinds, a digest of their spans, and all spans."""
    found = secrets.find_secrets(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    base = [rule.kind for rule in secrets.BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    common = F.filter("secrets", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *map(count, base), F.sha2(listed(common).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document holds, and the share of the item found there."""
    return decontamination.find_leaks(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def run_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that an earlier place in the corpus already has."""
    return lines.without_repeated_lines(_read(spark, tables_dir, "documents")).select("doc_id", "text", "lines_removed")


def run_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner product of scaled components."""
    vectors = _read(spark, tables_dir, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = vectors.where(finite).select("vec_id", scaled.alias("vector"))
    return search.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def run_encode_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text decoded from them."""
    coded = bpe.encode(_read(spark, tables_dir, "documents"), tokenizer_file(), decoded=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from the labels of three quarters of the documents."""
    found = language.predict(_read(spark, tables_dir, "documents"), fold(4) != 2)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def run_text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log-probability under a language model of four fifths of the documents."""
    found = ngrams.log_probabilities(_read(spark, tables_dir, "documents"), fold(5) != 1)
    return found.select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids lie in binary files of the whole corpus, read back from the files."""
    folder = workspace(spark, "token-files")
    token_files.write(_read(spark, tables_dir, "documents"), tokenizer_file(), folder)
    found = token_files.read(spark, folder)
    size = F.octet_length("ids") / 4
    return found.select("doc_id", "start", size.cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two thousand phrases of each language whose words hold together most firmly."""
    return phrases.collocations(_read(spark, tables_dir, "documents"))


def chat_digests(conversations: DataFrame, tokenizer: str, **options) -> DataFrame:
    """Numbers and digests of each conversation's turns and learned texts, read back from its formatted form."""
    formatted = chat.format_chats(conversations, tokenizer, **options)
    key = formatted.schema["conv_id"].dataType.simpleString()
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, current, turns, learned = chat.chat_tokenizer(definition), None, None, None

        def row() -> dict:
            return current | {"turns_sha256": turns.hexdigest(), "loss_sha256": learned.hexdigest()}

        for batch in batches:
            done = []
            for part in batch.to_pylist():
                if part["part"] == 0:
                    done += [row()] if current else []
                    current = {"conv_id": part["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    turns, learned = hashlib.sha256(), hashlib.sha256()
                for turn in chat.read_turns(part["formatted"]):
                    turns.update("".join(f"{x}\n" for x in turn).encode())
                    current["n_turns"] += 1
                for text in chat.learned_texts(np.array(part["ids"], np.int32), np.array(part["loss"], bool), coder):
                    learned.update(text.encode())
                    current["loss_chars"] += len(text)
                current["formatted_chars"] += len(part["formatted"])
            yield pa.RecordBatch.from_pylist(done, shape)
        if current:
            yield pa.RecordBatch.from_pylist([row()], shape)

    schema = f"conv_id {key}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    shape = to_arrow_schema(StructType.fromDDL(schema))
    return formatted.mapInArrow(run, schema)


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth row of ``vectors`` (``vec_id``, ``label``, ``embedding``), components scaled to integers."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = vectors.where(finite).select("vec_id", "label", scaled.alias("vector"))
    return negatives.hard_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0))
