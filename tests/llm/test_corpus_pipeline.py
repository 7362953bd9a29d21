"""The stages of the corpus pipeline on the smallest tables: what each keeps, drops and returns."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from rentwise.llm import decontamination, simhash, toxicity
from rentwise.llm.queries import fold, tokenizer_file


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, found = spark.read.parquet(f"{tables}/documents.parquet"), []
    for number, (name, stage) in enumerate(pipeline.STAGES):
        path = str(tmp_path_factory.mktemp("stage") / str(number))
        stage(spark, docs, tables).write.parquet(path)
        found.append((name, docs, spark.read.parquet(path)))
        docs = found[-1][2]
    return {name: (before, after) for name, before, after in found}, tables


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_stages_keep_the_columns_and_drop_what_their_operators_find(spark, stages):
    found, tables = stages
    for name, (before, after) in list(found.items())[:-1]:
        assert after.columns == before.columns and ids(after) <= ids(before), name
    before, after = found["toxicity"]
    scored = toxicity.score_documents(before, spark.read.parquet(f"{tables}/labels.parquet"), fold(4) != 2)
    assert ids(after) == ids(scored.where("predicted = 0"))
    before, after = found["line dedup"]
    assert ids(after) == ids(before)
    before, after = found["near duplicates"]
    assert ids(after) == ids(simhash.near_duplicates(before).where("doc_id = component_id"))
    before, after = found["benchmark decontamination"]
    leaks = ids(decontamination.find_leaks(before, spark.read.parquet(f"{tables}/benchmark.parquet")))
    assert leaks and ids(after) == ids(before) - leaks


def test_the_last_stage_encodes_what_is_left(stages):
    before, after = stages[0]["encoding"]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    wanted = {r.doc_id: tokenizer.encode(r.text, add_special_tokens=False).ids for r in before.collect()}
    assert {r.doc_id: r.ids for r in after.collect()} == wanted


def test_rows_without_an_id_are_judged_by_their_own_text(spark, stages):
    tables = stages[1]
    labels = pq.read_table(f"{tables}/labels.parquet").to_pandas()
    docs = pq.read_table(f"{tables}/documents.parquet").to_pandas()
    toxic = docs[docs.doc_id.isin(labels[labels.toxic == 1].doc_id)].text.iloc[0]
    added = spark.createDataFrame([(None, toxic, None, None, 1), (None, "a clean line", None, None, 1), (None, None, None, None, None)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    given = spark.read.parquet(f"{tables}/documents.parquet").select(added.columns).union(added)
    kept = toxicity.without_toxic(given, spark.read.parquet(f"{tables}/labels.parquet"), fold(4) != 2)
    texts = [r.text for r in kept.where("doc_id IS NULL").collect()]
    assert sorted(texts, key=str) == [None, "a clean line"]
