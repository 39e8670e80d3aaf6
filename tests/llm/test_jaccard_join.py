"""Tests that the size-aware Jaccard join finds the same links as an all-pairs comparison."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stepwell.llm import jaccard_components, jobs, jobs_sql, set_groups
from stepwell.llm.jaccard_join import choose_boundary
from stepwell.llm.kernels.arrays import lengths_to_offsets
from stepwell.llm.kernels.overlaps import PackedSets, count_overlaps
from stepwell.llm.shingles import HASH_BITS
from tests.llm import naive
from tests.llm.support import (
    create_null_and_duplicate_id_df,
    collect_by_id,
    create_corpus_df,
    generate_prose,
)
from tests.support import assert_matches_sql, make_df


def generate_near_duplicates(seed):
    """Generate clusters of texts of varying length by applying small edits to earlier texts."""
    rng = Random(seed)
    texts = [
        generate_prose(rng, num_words).split()
        for num_words in (1, 2, 4, 5, 6, 8, 9, 14, 20, 36, 60, 150)
    ]
    for _ in range(250):
        words = list(rng.choice([rng.choice(texts), texts[11]]))
        position = rng.choice([0, len(words), rng.randint(0, len(words))])
        words[position : position + rng.randint(0, 1)] = generate_prose(
            rng, rng.randint(0, 1)
        ).split()
        texts.append(words)
    texts = [rng.choice([str, str.upper])(" ".join(words)) for words in texts]
    texts += [None, "", " \t", "É", "é"]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def summarize_by_doc_id(df):
    return {doc_id: tuple(row.values()) for doc_id, row in collect_by_id(df).items()}


@pytest.mark.parametrize(
    ("threshold", "words", "plan"),
    [
        (0.8, 5, {"boundary": 32, "block_bytes": 5000, "tile_sets": 8}),
        (0.8, 5, {"boundary": 1}),
        (0.5, 2, {"boundary": 10_000}),
    ],
    ids=["light and heavy in small tiles", "all heavy", "all light"],
)
def test_links_and_components_match_all_pairs_comparison(spark, threshold, words, plan):
    texts = generate_near_duplicates(len(plan) + words)
    result_df = jaccard_components(
        create_corpus_df(spark, texts), threshold, words, **plan
    )
    assert summarize_by_doc_id(result_df) == naive.jaccard_components(
        texts, threshold, words
    )


def test_large_near_duplicate_cluster_is_compared_only_with_its_outliers(
    spark, monkeypatch
):
    rng = Random(8)
    tile_counts = []
    original_tiles = set_groups._tiles
    template = generate_prose(rng, 150).split()

    def mutate_template(num_edits):
        positions = rng.sample(range(150), num_edits)
        return " ".join(
            rng.choice("xy") if i in positions else word
            for i, word in enumerate(template)
        )

    def spy_on_tiles(*args):
        tile_counts.append(
            original_tiles(*args).selectExpr("count_if(size(sides) = 2)").first()[0]
        )
        return original_tiles(*args)

    monkeypatch.setattr(set_groups, "_tiles", spy_on_tiles)
    texts = {
        doc_id: mutate_template(3 if doc_id % 100 == 50 else 1) for doc_id in range(500)
    }
    result_df = jaccard_components(create_corpus_df(spark, texts), tile_sets=10)

    assert summarize_by_doc_id(result_df) == naive.jaccard_components(texts)
    assert tile_counts[0] < 100


def test_texts_with_same_shared_shingles_link_only_when_threshold_is_met(spark):
    texts = {
        1: "a b c d x",
        2: "a b c d y",
        3: "e f g h v",
        4: "e f g h w",
        5: "e f g h",
    }
    actual = summarize_by_doc_id(
        jaccard_components(create_corpus_df(spark, texts), 0.8, 1)
    )
    assert actual == {
        1: (5, 1, 0),
        2: (5, 2, 0),
        3: (5, 3, 1),
        4: (5, 3, 1),
        5: (4, 3, 2),
    }


def test_handles_null_and_duplicate_ids_extra_columns_and_empty_input(spark):
    docs_df = create_null_and_duplicate_id_df(spark, "one two three")
    assert summarize_by_doc_id(jaccard_components(docs_df)) == {
        1: (1, 1, 1),
        2: (1, 1, 1),
        3: (0, 3, 0),
    }
    assert jaccard_components(docs_df.limit(0)).isEmpty()


@pytest.mark.parametrize(("rank", "boundary"), [(1, 1), (14, 32), (28, 1024)])
def test_size_boundary_increases_with_inverted_list_length(spark, rank, boundary):
    rows = [(size, size // 5, 1, [rank << HASH_BITS] * size) for size in (20, 1000)]
    sets_df = make_df(
        spark, "size BIGINT, probes BIGINT, copies BIGINT, prefix ARRAY<BIGINT>", rows
    )
    assert choose_boundary(sets_df) == boundary


@settings(deadline=None, max_examples=30)
@given(st.randoms(use_true_random=True), st.integers(1, 100))
def test_overlap_counts_match_set_intersection_for_short_and_long_lists(rng, num_sets):
    def generate_sets():
        sizes = rng.choices(range(9), k=num_sets)
        return [{int(rng.paretovariate(0.4)) for _ in range(size)} for size in sizes]

    def pack_sets(sets):
        tokens = np.array(
            [token % 2**62 for members in sets for token in members], np.int64
        )
        return PackedSets(tokens, lengths_to_offsets(np.array(list(map(len, sets)))))

    left, right = generate_sets(), generate_sets()
    expected = [[len(left_set & right_set) for right_set in right] for left_set in left]
    assert count_overlaps(pack_sets(left), pack_sets(right)).tolist() == expected


def test_near_duplicates_job_matches_reference_sql(spark, sample_tables):
    result_df = jobs.near_duplicates(spark, sample_tables)
    assert_matches_sql(result_df, sample_tables, jobs_sql.JACCARD_COMPONENTS)
