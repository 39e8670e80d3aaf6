"""Tests that word-level and byte-level substring deduplication match a brute-force search."""

import hashlib
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stepwell.llm import jobs, jobs_sql, remove_repeated_bytes, remove_repeated_passages
from stepwell.llm.kernels.anchors import find_anchor_runs
from stepwell.llm.kernels.arrays import lengths_to_offsets
from stepwell.llm.kernels.suffix_automaton import SuffixAutomaton
from stepwell.llm.kernels.words import hash_ngrams
from tests.llm import naive
from tests.llm.support import (
    create_null_and_duplicate_id_df,
    collect_by_id,
    create_corpus_df,
    generate_overlapping_texts,
    generate_prose,
    read_stored_rows,
)
from tests.support import assert_matches_sql

BINARY_ALPHABET_TEXT = st.text("ab", max_size=30)


def get_removed_spans(row):
    return [(span["start"], span["end"]) for span in row["removed_spans"]]


def assert_words_removed(rows_by_id, texts, window):
    words = {doc_id: tuple(naive.split_words(text)) for doc_id, text in texts.items()}
    assert {
        doc_id: (tuple(naive.split_words(row["kept_text"])), get_removed_spans(row))
        for doc_id, row in rows_by_id.items()
    } == naive.remove_repeated_spans(words, window)


def assert_bytes_removed(rows_by_id, texts, window):
    contents = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = naive.remove_repeated_spans(contents, window)
    assert {
        doc_id: (row["kept_bytes"], get_removed_spans(row))
        for doc_id, row in rows_by_id.items()
    } == expected


@given(st.lists(BINARY_ALPHABET_TEXT, max_size=3), BINARY_ALPHABET_TEXT)
def test_matching_statistics_equal_longest_match_lengths(passages, text):
    def get_longest_match_length(end):
        match_lengths = (
            end - start
            for start in range(end)
            for p in passages
            if text[start:end] in p
        )
        return max(match_lengths, default=0)

    expected = [get_longest_match_length(end + 1) for end in range(len(text))]
    assert SuffixAutomaton(passages).matching_statistics(text) == expected


@given(st.lists(BINARY_ALPHABET_TEXT, max_size=4), st.integers(1, 4), st.integers(0, 6))
def test_each_window_has_one_anchor_shared_by_identical_windows(
    rows, ngram_size, extra_length
):
    window = ngram_size + extra_length
    content = "".join(rows)
    byte_values = np.array(list(content.encode()), np.uint64)
    offsets = lengths_to_offsets(np.array(list(map(len, rows)), np.int64))
    runs = find_anchor_runs(
        hash_ngrams(byte_values, ngram_size), ngram_size, offsets, window
    )

    windows = [
        (content[position : position + window], anchor)
        for anchor, _, start, count in zip(*runs)
        for position in range(start, start + count)
    ]
    expected = [
        row[i : i + window] for row in rows for i in range(len(row) - window + 1)
    ]
    assert [text for text, _ in windows] == expected
    assert len(set(windows)) == len(set(expected))


@pytest.mark.parametrize(
    ("window", "settings"),
    [
        (50, {}),
        (12, {"broadcast_bytes": 0, "reader_bytes_per_task": 300}),
        (1, {"broadcast_bytes": 40}),
    ],
    ids=["broadcast", "shuffled and salted", "both"],
)
def test_word_dedup_matches_brute_force(spark, window, settings):
    texts = generate_overlapping_texts(window)
    rows_by_id = collect_by_id(
        remove_repeated_passages(create_corpus_df(spark, texts), window, **settings)
    )
    assert_words_removed(rows_by_id, texts, window)
    assert (
        any(0 < row["n_removed"] < row["n_words"] for row in rows_by_id.values())
        or window == 1
    )


@pytest.mark.parametrize(
    ("window", "settings"),
    [
        (50, {}),
        (50, {"bucket_windows": 500, "fan_out": 4, "waves_per_pass": 1}),
        (5, {}),
    ],
    ids=["one bucket", "hot anchors and several passes", "short windows"],
)
def test_byte_dedup_matches_brute_force(spark, window, settings):
    texts = generate_overlapping_texts(window + len(settings))
    assert_bytes_removed(
        collect_by_id(
            remove_repeated_bytes(create_corpus_df(spark, texts), window, **settings)
        ),
        texts,
        window,
    )


def test_handles_very_long_text_and_high_frequency_passage(spark):
    rng = Random(1)
    long_text = generate_prose(rng, 200_000)
    passage = generate_prose(rng, 60)
    texts = {
        n: f"{generate_prose(rng, 9)} {passage * (n % 3 < 1)} {generate_prose(rng, 9)}"
        for n in range(90)
    }
    texts |= {100: long_text, 101: f"{long_text[-700_000:]} {passage}"}
    docs_df = create_corpus_df(spark, texts)

    assert_words_removed(collect_by_id(remove_repeated_passages(docs_df)), texts, 50)
    assert_bytes_removed(collect_by_id(remove_repeated_bytes(docs_df)), texts, 50)


def test_word_dedup_preserves_whitespace_and_byte_dedup_may_split_characters(spark):
    docs_df = create_corpus_df(spark, {1: "b c d é", 2: " a\tb  c\nd\n\ne\n", 3: "d è"})
    assert (
        collect_by_id(remove_repeated_passages(docs_df, 3))[2]["kept_text"] == " a\te\n"
    )
    assert collect_by_id(remove_repeated_bytes(docs_df, 3))[3]["kept_text"] == "�"


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_handles_null_and_duplicate_ids_extra_columns_and_empty_input(spark, remove):
    docs_df = create_null_and_duplicate_id_df(spark, "one two three")
    deduplicated_texts = {
        doc_id: row["kept_text"]
        for doc_id, row in collect_by_id(remove(docs_df, 3)).items()
    }
    assert deduplicated_texts == {1: "one two three", 2: "", 3: ""}
    assert remove(docs_df.limit(0)).isEmpty()


def test_word_dedup_job_matches_reference_sql(spark, sample_tables):
    result_df = jobs.repeated_passages(spark, sample_tables)
    assert_matches_sql(result_df, sample_tables, jobs_sql.WORDS_AFTER_PASSAGE_DEDUP)


def test_byte_dedup_job_counts_and_digests_match_brute_force(spark, sample_tables):
    contents = {
        row["doc_id"]: row["text"].encode()
        for row in read_stored_rows(sample_tables, "documents")
    }
    assert collect_by_id(jobs.repeated_bytes(spark, sample_tables)) == {
        doc_id: {
            "n_bytes": len(contents[doc_id]),
            "n_removed": len(contents[doc_id]) - len(kept_bytes),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
        }
        for doc_id, (kept_bytes, spans) in naive.remove_repeated_spans(
            contents, 50
        ).items()
    }
