"""Tests that sequence packing is lossless, splits only oversized documents and needs little padding."""

import math
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stepwell.llm import assemble_sequences, jobs, pack_documents
from stepwell.llm.kernels.best_fit import BestFitPacker
from stepwell.llm.kernels.tokens import CachingEncoder
from tests.llm.support import (
    create_null_and_duplicate_id_df,
    create_corpus_df,
    generate_prose,
    get_tokenizer_path,
)
from tests.support import to_multiset

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "It's",
        " 'll",
        "ΟΔΟΣ",
        "İ",
        "e\u0301",
        " \u0301",
        "12",
        "\xa0",
        "\u2028",
        "\x1c",
    ),
    *(
        "\0",
        "😀",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "\r\n",
        "\x0b",
        "\x85",
        "a.b",
        "x" * 300,
    ),
]


@given(st.lists(st.integers(1, 12), max_size=40), st.integers(1, 4))
def test_packer_selects_best_fit_and_closes_fullest_bin(sizes, max_open_bins):
    packer, free_capacities = BestFitPacker(12, max_open_bins), []
    for size in sizes:
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= size), default=12
        )
        if best_fit < 12 or size < 12 and len(free_capacities) == max_open_bins:
            free_capacities.remove(best_fit if best_fit < 12 else min(free_capacities))
        free_capacities += [best_fit - size] * (best_fit > size)
        assert packer.place(size)[1] == 12 - best_fit
        assert packer.bins_open == len(free_capacities) <= max_open_bins


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
def test_caching_encoder_matches_full_text_tokenization(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = Random(2)
    encoder = CachingEncoder(tokenizer.to_str(), most_words=700)
    assert encoder.is_word_wise == (name == WORD_ENDS)
    for _ in range(6):
        texts = [
            "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(8)))
            for _ in range(150)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_token_ids.tolist()
            for doc_token_ids in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_documents_round_trip_through_packed_sequences(spark):
    rng = Random(4)
    tokenizer_path = get_tokenizer_path(WORD_ENDS)
    texts = {doc_id: generate_prose(rng, rng.randrange(40)) for doc_id in range(200)}
    texts |= {
        200: None,
        201: "a " * 63,
        202: "a " * 64,
        203: generate_prose(rng, 30_000),
    }
    options = {"open_bins": 3, "lookahead": 1, "shard_bytes": 50_000}
    pieces_df, repartitioned_pieces_df = (
        pack_documents(
            create_corpus_df(spark, texts, n), tokenizer_path, 1, 64, **options
        )
        for n in (1, 4)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }

    restored = defaultdict(list)
    for row in sorted(pieces_df.collect()):
        assert row.start == len(restored[row.doc_id]) == 64 * row.piece
        token_ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        restored[row.doc_id] += token_ids[row.offset : row.offset + row.length].tolist()
    encode = Tokenizer.from_file(tokenizer_path).encode
    assert restored == {
        doc_id: [*encode(text or "").ids, 1] for doc_id, text in texts.items()
    }
    assert all(len(row.ids) == 4 * row.length <= 4 * 64 for row in sequences.values())
    assert to_multiset(pieces_df) == to_multiset(repartitioned_pieces_df)


def test_packs_every_row_and_handles_empty_input(spark):
    docs_df = create_null_and_duplicate_id_df(spark, "one two three")
    tokenizer_path = get_tokenizer_path(WORD_ENDS)
    lengths = to_multiset(
        pack_documents(docs_df, tokenizer_path, 1).select("doc_id", "length")
    )
    assert lengths == {(1, 4): 2, (2, 4): 1, (2, 1): 2, (None, 4): 1, (3, 1): 1}
    assert pack_documents(docs_df.limit(0), tokenizer_path, 1).isEmpty()


def test_packing_job_sequence_count_is_near_optimal(spark, tables_root):
    pieces_df = jobs.packed_pieces(spark, str(tables_root / "sf0.01"))
    num_sequences, num_tokens = pieces_df.selectExpr(
        "count(DISTINCT sequence_id)", "sum(length)"
    ).first()
    assert num_sequences <= math.ceil(num_tokens / jobs.SEQUENCE_TOKENS) + 1
