"""Tests that positional index searches return the same matches as a full scan."""

import pytest

from stepwell.llm import PositionalIndex, find_contamination, jobs, jobs_sql
from tests.llm import naive
from tests.llm.support import (
    create_null_and_duplicate_id_df,
    collect_by_id,
    create_corpus_df,
    generate_overlapping_texts,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, to_multiset, get_executed_plan, make_df

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
VOCABULARY = ("a", "B,", "c-d", "É", "é", "7", "x_y", "!")


def summarize_by_doc_id(df):
    doc_rows = collect_by_id(df).items()
    return {
        doc_id: (row["n_words"], row["n_hit"], row["item_ids"])
        for doc_id, row in doc_rows
    }


@pytest.mark.parametrize(("window", "slop"), [(10, 0), (6, 2)])
def test_contamination_matches_full_scan(spark, window, slop):
    texts = generate_overlapping_texts(window, vocabulary=VOCABULARY)
    excerpts = [
        text[5 : 20 + 3 * i] for i, text in enumerate(filter(None, texts.values()))
    ]
    items = [
        *enumerate(excerpts[:20]),
        (3, excerpts[3]),
        (3, "é É"),
        (None, "7 7 a"),
        (90, None),
    ]
    index = PositionalIndex.build(create_corpus_df(spark, texts), segment_bytes=1500)

    result_df = find_contamination(
        index, make_df(spark, ITEMS_SCHEMA, items), window, slop=slop
    )
    assert summarize_by_doc_id(result_df) == naive.compute_contamination(
        texts, items, window, slop
    )


def test_persisted_index_supports_phrase_and_proximity_search_in_blocks(
    spark, tmp_path
):
    texts = {
        1: "A quick brown fox",
        2: "jumps; the QUICK, red and brown fox",
        3: "fox " * 300_000,
    }
    PositionalIndex.build(
        create_corpus_df(spark, texts, partitions=1), tmp_path / "index"
    )
    index = PositionalIndex(spark, tmp_path / "index")
    items_df = make_df(
        spark, ITEMS_SCHEMA, [(7, "quick brown"), (8, "fox jumps"), (9, "fox fox")]
    )

    exact_matches = {(1, "7", 1, 3), (3, "9", 0, 300_000)}
    assert set(to_multiset(index.search(items_df, slop=1))) == exact_matches
    assert set(
        to_multiset(index.search(items_df, slop=2, block_bytes=50))
    ) == exact_matches | {(2, "7", 2, 6)}
    assert "gaps" not in get_executed_plan(index.documents())


def test_handles_null_and_duplicate_ids_extra_columns_and_empty_input(spark):
    docs_df = create_null_and_duplicate_id_df(spark, "one two three")
    items_df = with_conflicting_columns(
        make_df(spark, ITEMS_SCHEMA, [(10, "two three"), (9, "one"), (8, "?!")])
    )
    index = PositionalIndex.build(docs_df)
    expected_hit = (3, 3, ["10", "9"])

    assert summarize_by_doc_id(find_contamination(index, items_df)) == {
        1: expected_hit,
        2: expected_hit,
        3: (0, 0, []),
    }
    assert (
        find_contamination(index, items_df.limit(0)).where("NOT contaminated").count()
        == 3
    )
    assert find_contamination(
        PositionalIndex.build(docs_df.limit(0)), items_df
    ).isEmpty()
    empty_text_index = PositionalIndex.build(docs_df.where("doc_id = 3"))
    assert summarize_by_doc_id(find_contamination(empty_text_index, items_df)) == {
        3: (0, 0, [])
    }


def test_benchmark_overlap_job_matches_reference_sql(spark, sample_tables):
    result_df = jobs.benchmark_overlap(spark, sample_tables)
    assert_matches_sql(result_df, sample_tables, jobs_sql.BENCHMARK_HITS)
