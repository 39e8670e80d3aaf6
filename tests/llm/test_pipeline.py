"""Tests that each corpus pipeline stage removes only the data it targets."""

from random import Random

import pytest

import corpus_pipeline
from stepwell.llm.jobs import PSEUDONYM_KEY_CONF
from stepwell.session import default_setting
from stepwell.sources.tables import table_path
from stepwell.storage.scratch import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, make_df

CLEAN_DOC_IDS = list(range(40))
# Synthetic email address and benchmark question.
EMAIL_ADDRESS = "jo.doe@example.org"
QUESTION = generate_prose(Random(0), 12)


@pytest.fixture(autouse=True)
def pseudonym_key(spark):
    spark.conf.set(PSEUDONYM_KEY_CONF, "a key for the tests")
    yield
    spark.conf.unset(PSEUDONYM_KEY_CONF)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, languages = Random(1), list(SYLLABLES) * 10
    rows = [
        (doc_id, generate_prose(rng, 120, lang), lang)
        for doc_id, lang in zip(CLEAN_DOC_IDS, languages)
    ]
    rows += [
        rows[0],
        (None, generate_prose(rng, 50), "en"),
        (50, None, "en"),
        (51, "1234 ?!", None),
        (60, rows[1][1], None),
        (61, f"{rows[2][1]} more", "fr"),
        (70, f"{generate_prose(rng, 40)} {QUESTION.upper()}", "en"),
        (80, f"{generate_prose(rng, 5000)} {EMAIL_ADDRESS} 1/2/2020", None),
    ]
    docs_df = make_df(
        spark, DOCUMENT_SCHEMA, [(*row, None, row[1] and len(row[1])) for row in rows]
    )
    data_dir = tmp_path_factory.mktemp("corpus")
    with_conflicting_columns(docs_df).write.parquet(table_path(data_dir, "documents"))
    benchmark_df = make_df(spark, "item_id BIGINT, text STRING", [(1, QUESTION)])
    benchmark_df.write.parquet(table_path(data_dir, "benchmark"))
    return str(data_dir)


def test_each_stage_cleans_its_target_rows_and_preserves_schema(spark, folder):
    docs_df = input_df = spark.read.parquet(table_path(folder, "documents"))
    extra_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.schema == input_df.schema
        doc_ids = [
            row.doc_id
            for row in docs_df.where("score = 'extra'").orderBy("doc_id").collect()
        ]
        for doc_id in CLEAN_DOC_IDS:
            doc_ids.remove(doc_id)
        extra_ids_by_stage.append(doc_ids)

    assert extra_ids_by_stage == [[None, 0, 60, 61, 70, 80], [70, 80], [80], [80]]
    pseudonymized_row = docs_df.where("doc_id = 80").first()
    assert (
        EMAIL_ADDRESS not in pseudonymized_row.text
        and pseudonymized_row.n_chars == len(pseudonymized_row.text)
    )


@pytest.mark.parametrize("too_many", [False, True])
def test_documents_are_shuffled_only_when_excluded_ids_exceed_broadcast_limit(
    spark, monkeypatch, too_many
):
    if too_many:
        monkeypatch.setattr(corpus_pipeline, "_MOST_IDS_BROADCAST", 9)
    docs_df = materialize(
        spark.range(30).selectExpr("id AS doc_id", "string(id) AS text")
    )
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", 1):
        filtered_df = corpus_pipeline._exclude_documents(
            docs_df, materialize(docs_df).where("doc_id >= 20")
        )
        assert (
            "Exchange hashpartitioning" in get_executed_plan(filtered_df)
        ) == too_many
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(20))


def test_run_packs_documents_that_pass_all_stages(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row.doc_id for row in pieces if row.piece == 0) == [
        *CLEAN_DOC_IDS,
        80,
    ]
    assert {row.doc_id for row in pieces if row.piece} == {80}


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = materialize(spark.read.parquet(table_path(folder, "documents")).limit(0))
    assert all(
        stage(spark, empty_df, folder).isEmpty() for _, stage in corpus_pipeline.STAGES
    )
