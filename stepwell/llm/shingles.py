"""Convert documents to sets of word shingles, ordered by document frequency.

Documents are hash-partitioned into blocks. Each block pre-aggregates its shingle counts and
shuffles one truncated hash per shingle for the corpus-wide sum, so a shingle that appears in every
document costs only one entry per block. Ranks are returned in request order, one byte each.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from stepwell.llm.corpus import count_blocks
from stepwell.llm.kernels.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
    to_binary,
)
from stepwell.llm.kernels.words import LOWER_CASE, Words, hash_ngrams, window_starts
from stepwell.llm.tasks import batch_from_columns, prepare_session, iter_text_slices

HASH_BITS = 58
"""Low bits of a token used for the shingle hash. The high bits hold its rank, the base-2 logarithm
of its document frequency."""

_RANK_REQUEST_SCHEMA = "bucket BIGINT, asker BIGINT, hashes BINARY, counts BINARY"
_RANK_RESPONSE_SCHEMA = "asker BIGINT, bucket BIGINT, ranks BINARY"
_SHINGLE_SET_SCHEMA = (
    "doc_id BIGINT, size BIGINT, signature BINARY, shared BINARY, prefix ARRAY<BIGINT>"
)


def build_shingle_sets(
    texts: DataFrame, shingle_size: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return each document's distinct shingle count as ``size``, with its similarity join inputs.

    ``shared`` holds the tokens that also occur in other documents, rarest first. ``prefix`` holds
    the leading tokens that any similar set must overlap, plus one extra token. Sets with the same
    ``signature`` have the same size and shared tokens. The signature is null if too few tokens are
    shared to reach the threshold.
    """
    prepare_session(texts.sparkSession)
    num_blocks = count_blocks(texts, block_bytes)
    blocks = texts.selectExpr(
        "*", f"pmod(xxhash64(doc_id), {num_blocks}) AS block"
    ).groupBy("block")
    rank_responses = (
        blocks.applyInArrow(
            lambda block: _build_rank_requests(block, shingle_size, num_blocks),
            _RANK_REQUEST_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda requests: _build_rank_responses(requests), _RANK_RESPONSE_SCHEMA
        )
    )
    return blocks.cogroup(rank_responses.groupBy("asker")).applyInArrow(
        lambda block, responses: _build_ordered_sets(
            block, responses, shingle_size, threshold
        ),
        _SHINGLE_SET_SCHEMA,
    )


def _build_postings(
    block: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, row index) pairs in a block, sorted by hash."""
    hashes, row_indices, row_offset = [], [], 0
    for batch in iter_text_slices(block.to_batches()):
        words = Words.of(batch["text"], LOWER_CASE)
        word_hashes = words.hashes()
        shingle_rows, shingle_starts = window_starts(words.offsets, shingle_size)
        short_rows = np.flatnonzero((words.counts > 0) & (words.counts < shingle_size))
        word_counts = words.counts[short_rows]
        positional_hashes = word_hashes[
            concat_ranges(words.offsets[short_rows], word_counts)
        ] + concat_ranges(0, word_counts).view("u8")
        short_doc_hashes = mix64(
            row_sums(
                mix64(positional_hashes), lengths_to_offsets(word_counts), np.uint64
            )
        )
        hashes += [
            hash_ngrams(word_hashes, shingle_size)[shingle_starts],
            short_doc_hashes,
        ]
        row_indices += [
            (shingle_rows + row_offset).astype(np.int32),
            (short_rows + row_offset).astype(np.int32),
        ]
        row_offset += len(batch)
    hashes = np.concatenate(hashes)
    row_indices = np.concatenate(row_indices)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    row_indices = row_indices[order]
    distinct_indices = run_offsets(hashes, row_indices)[:-1]
    return hashes[distinct_indices], row_indices[distinct_indices]


def _build_rank_requests(
    block: pa.Table, shingle_size: int, num_buckets: int
) -> pa.Table:
    """Count a block's shingles and return one rank request per bucket.

    A hash's high bits select the bucket and its low bits are sent. Collisions only inflate counts.
    """
    hashes, _ = _build_postings(block, shingle_size)
    hash_offsets = run_offsets(hashes)
    hashes = hashes[hash_offsets[:-1]]
    counts = np.minimum(np.diff(hash_offsets), 0xFFFF).astype(np.uint16)
    bucket_ids = ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)
    bucket_offsets = run_offsets(bucket_ids)
    block_ids = np.full(len(bucket_offsets) - 1, block["block"][0].as_py())
    payload = (
        to_binary(hashes.astype(np.uint32), bucket_offsets),
        to_binary(counts, bucket_offsets),
    )
    return pa.table(
        batch_from_columns(
            _RANK_REQUEST_SCHEMA, bucket_ids[bucket_offsets[:-1]], block_ids, *payload
        )
    )


def _build_rank_responses(requests: pa.Table) -> pa.Table:
    hashes, request_offsets = from_binary(requests["hashes"], np.uint32)
    counts, _ = from_binary(requests["counts"], np.uint16)
    order = np.argsort(hashes)
    hash_offsets = run_offsets(hashes[order])
    rank_per_hash = np.minimum(
        np.ceil(np.log2(row_sums(counts[order], hash_offsets))), 31
    ).astype(np.uint8)
    ranks = np.empty(len(hashes), np.uint8)
    ranks[order] = np.repeat(rank_per_hash, np.diff(hash_offsets))
    return requests.select(["asker", "bucket"]).append_column(
        "ranks", to_binary(ranks, request_offsets)
    )


def _build_ordered_sets(
    block: pa.Table, responses: pa.Table, shingle_size: int, threshold: Fraction
) -> pa.Table:
    hashes, row_indices = _build_postings(block, shingle_size)
    ranks, _ = from_binary(responses.sort_by("bucket")["ranks"])
    ranks = np.repeat(ranks, np.diff(run_offsets(hashes)))
    sizes = np.bincount(row_indices, minlength=len(block))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    shared_counts = np.bincount(row_indices[ranks > 0], minlength=len(block))
    shared_counts[shared_counts < min_overlap] = 0

    keep_mask = (ranks > 0) & (shared_counts[row_indices] > 0)
    tokens = ranks[keep_mask].astype(np.int64) << HASH_BITS | (
        hashes[keep_mask] >> 64 - HASH_BITS
    ).view("i8")
    tokens = tokens[np.lexsort((ranks[keep_mask], row_indices[keep_mask]))]
    offsets = lengths_to_offsets(shared_counts)
    signatures = [
        xxhash.xxh3_128_digest(tokens[start:end], seed=size) if end > start else None
        for size, (start, end) in zip(sizes.tolist(), pairwise(offsets))
    ]
    prefix_lengths = np.clip(shared_counts - min_overlap + 2, 0, shared_counts)
    prefixes = pa.ListArray.from_arrays(
        lengths_to_offsets(prefix_lengths),
        tokens[concat_ranges(offsets[:-1], prefix_lengths)],
    )
    doc_ids = block["doc_id"].to_numpy()
    packed_tokens = to_binary(tokens, offsets)
    return pa.table(
        batch_from_columns(
            _SHINGLE_SET_SCHEMA, doc_ids, sizes, signatures, packed_tokens, prefixes
        )
    )
