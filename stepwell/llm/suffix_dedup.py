"""Byte-level exact substring deduplication using a depth-limited suffix sort.

Suffixes only need to be sorted up to the threshold length: those still equal at that depth are
exactly the duplicate windows. The sort is a most-significant-digit (MSD) radix sort.

1. The leading digit is the window's anchor. Adjacent suffixes share an anchor, so they are shuffled
   to their bucket as one piece of text, at under four bytes per suffix before compression.
2. Each shuffle partitions into at most ``fan_out`` buckets. A corpus that needs more uses extra
   passes, which keeps every shuffle block large enough to compress.
3. Within a bucket, the digits are the window's own bytes, so the result is exact.

Hot anchors that would skew their bucket are first sorted map-side, which removes nearly all of
their duplicates. Their remaining windows are shuffled individually.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.llm.corpus import get_document_texts
from stepwell.llm.kernels.anchors import AnchorRuns, find_anchor_runs
from stepwell.llm.kernels.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    find_sorted_indices,
    concat_ranges,
    run_offsets,
    iter_row_chunks,
    value_counts,
)
from stepwell.llm.kernels.suffix_sort import Pieces, split_by_repetition
from stepwell.llm.kernels.words import hash_ngrams, sliding_uint64, window_starts
from stepwell.llm.spans import remove_spans
from stepwell.llm.tasks import (
    arrow_schema,
    batch_from_columns,
    batch_from_rows,
    map_slices,
    iter_text_slices,
)
from stepwell.storage.scratch import Stage, materialize, working_tables

_ANCHOR_LOAD_SCHEMA = "anchor BIGINT, windows BIGINT"
_SHUFFLE_BLOCK_SCHEMA = "bucket BIGINT, source BIGINT, numbers BINARY, content BINARY"
_SPAN_SCHEMA = "doc_id BIGINT, origin INT, length INT"
_MATCH_RESULT_SCHEMA = f"{_SPAN_SCHEMA}, text BINARY"
"""A byte span: a duplicate to remove if ``text`` is null, otherwise still unresolved."""

_SLICE_BYTES = 8 << 20
_WINDOWS_PER_BLOCK = 1 << 16
_BITS_WITHIN_BUCKET = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    bucket_windows: int = 6_000_000,
    fan_out: int = 1024,
    waves_per_pass: int = 2,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also occur under a lower ``doc_id``.

    Texts are treated as UTF-8. Duplicates are detected against the original input and never cross
    document boundaries, and repeats within a single document are kept. The result has one row per
    document: ``doc_id``, ``n_bytes``, ``n_removed``, ``kept_bytes`` and the merged
    ``removed_spans``. A span may split a multi-byte character; ``kept_text`` replaces the leftover
    bytes with U+FFFD.

    Each task sorts about ``bucket_windows`` suffixes at a time. Buckets are processed in waves,
    each of which rescans the input, so more waves need less disk space.

    Null text is treated as empty. Rows with a null id are dropped, rows with the same id are
    deduplicated (keeping the maximum text), other columns are ignored, and empty input produces
    empty output.
    """
    if min_bytes < 1 or fan_out < 2:
        raise ValueError("min_bytes must be at least 1 and fan_out at least 2")
    texts_df = get_document_texts(docs)
    with working_tables(docs.sparkSession) as stage:
        num_buckets, hot_anchors = _plan_buckets(
            texts_df, min_bytes, bucket_windows, stage
        )
        num_passes = max(1, math.ceil(math.log(num_buckets, fan_out)))
        sorter = _DistributedSuffixSort(
            depth=min_bytes,
            buckets=num_buckets,
            passes=num_passes,
            fan_out=math.ceil(num_buckets ** (1 / num_passes)),
            waves=min(num_buckets, num_passes * waves_per_pass),
            hot=docs.sparkSession.sparkContext.broadcast(hot_anchors),
        )
        hot_input_df = texts_df if len(hot_anchors) else texts_df.limit(0)
        hot_results_df = stage(
            hot_input_df.mapInArrow(sorter.settle_hot, _MATCH_RESULT_SCHEMA)
        )
        unresolved_df = hot_results_df.where("text IS NOT NULL")
        span_dfs = [
            stage(sorter.run_wave(texts_df, unresolved_df, wave))
            for wave in range(sorter.waves)
        ]
        span_dfs.append(hot_results_df.where("text IS NULL").drop("text"))
        spans_df = materialize(reduce(DataFrame.unionByName, span_dfs))
        sorter.hot.destroy()
    return remove_spans(texts_df, spans_df, of_words=False).selectExpr(
        "doc_id",
        "n_units AS n_bytes",
        "n_removed",
        "kept AS kept_bytes",
        "make_valid_utf8(string(kept)) AS kept_text",
        "removed_spans",
    )


def _plan_buckets(
    texts_df: DataFrame, depth: int, bucket_windows: int, stage: Stage
) -> tuple[int, np.ndarray]:
    """Return the bucket count and the hot anchors, which would each fill over 1/16 of a bucket.

    Both are estimated by sampling evenly spaced windows from every text. They only affect where a
    suffix is sorted, never the result. There are at most 16 hot anchors per bucket.
    """
    stride = max(1, bucket_windows // 1024)
    samples_df = map_slices(
        texts_df,
        partial(_sample_anchor_load, depth, stride),
        _ANCHOR_LOAD_SCHEMA,
        _SLICE_BYTES,
    )
    anchor_load_df = stage(
        samples_df.groupBy("anchor").agg(F.sum("windows").alias("windows"))
    )
    (total_windows,) = anchor_load_df.selectExpr("coalesce(sum(windows), 0)").first()
    hot_anchors = (
        anchor_load_df.where(f"windows > {bucket_windows // 16}")
        .toArrow()["anchor"]
        .to_numpy()
    )
    return max(1, math.ceil(total_windows / bucket_windows)), np.sort(hot_anchors)


@dataclass(frozen=True)
class _DistributedSuffixSort:
    """Partitioning plan and execution steps for one distributed suffix sort."""

    depth: int
    buckets: int
    passes: int
    fan_out: int
    waves: int
    hot: Broadcast

    def run_wave(
        self, texts_df: DataFrame, unresolved_df: DataFrame, wave: int
    ) -> DataFrame:
        """Return the duplicate spans among the suffixes in this wave's buckets."""
        partition_by_anchor = partial(self._deal, self._cool_pieces, _SLICE_BYTES, wave)
        partition_by_window = partial(
            self._deal, self._single_windows, _SLICE_BYTES // self.depth, wave
        )
        blocks_df = texts_df.mapInArrow(
            partition_by_anchor, _SHUFFLE_BLOCK_SCHEMA
        ).unionByName(
            unresolved_df.mapInArrow(partition_by_window, _SHUFFLE_BLOCK_SCHEMA)
        )
        for remaining_passes in reversed(range(1, self.passes)):
            source_group = F.expr(f"source % {self.fan_out**remaining_passes}").alias(
                "share"
            )
            blocks_df = blocks_df.groupBy("bucket", source_group).applyInArrow(
                self._dealing_on(remaining_passes - 1), _SHUFFLE_BLOCK_SCHEMA
            )
        return blocks_df.groupBy("bucket").applyInArrow(
            lambda rows: self._finish(rows), _SPAN_SCHEMA
        )

    def settle_hot(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deduplicate hot-anchor suffixes within each slice, keeping text for first occurrences."""
        for rows in iter_text_slices(batches, _SLICE_BYTES):
            pieces = _build_anchored_pieces(rows, self.depth)
            pieces = pieces[
                find_sorted_indices(self.hot.value, pieces.lead) >= 0
            ].in_order()
            for start, end in iter_row_chunks(
                lengths_to_offsets(pieces.length), 16 * _WINDOWS_PER_BLOCK
            ):
                runs, duplicate_mask = split_by_repetition(
                    pieces[start:end], self.depth
                )
                # Copy to bytes: Arrow never releases a memoryview, so the whole slice would leak.
                texts = [
                    None if is_duplicate else bytes(text)
                    for is_duplicate, text in zip(duplicate_mask, runs.texts())
                ]
                yield batch_from_columns(
                    _MATCH_RESULT_SCHEMA, runs.doc_id, runs.origin, runs.length, texts
                )

    def _cool_pieces(self, rows: pa.RecordBatch) -> Pieces:
        pieces = _build_anchored_pieces(rows, self.depth)
        return pieces[find_sorted_indices(self.hot.value, pieces.lead) < 0]

    def _single_windows(self, rows: pa.RecordBatch) -> Pieces:
        content, offsets = from_binary(rows["text"])
        row_indices, starts = window_starts(offsets, self.depth)
        hashes = hash_ngrams(content.astype(np.uint64), self.depth)[starts].view(
            np.int64
        )
        origins = rows["origin"].to_numpy()[row_indices] + starts - offsets[row_indices]
        lengths = np.full(len(starts), self.depth)
        return Pieces(
            content,
            hashes,
            rows["doc_id"].to_numpy()[row_indices],
            origins,
            starts,
            lengths,
        )

    def _deal(
        self,
        build_pieces: Callable[[pa.RecordBatch], Pieces],
        slice_bytes: int,
        wave: int,
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_text_slices(batches, slice_bytes):
            pieces = build_pieces(rows)
            pieces = replace(
                pieces, lead=pieces.lead % (self.buckets << _BITS_WITHIN_BUCKET)
            )
            in_wave = (
                pieces.lead >> _BITS_WITHIN_BUCKET
            ) * self.waves // self.buckets == wave
            yield self._parcels(
                pieces[in_wave], self.passes - 1, TaskContext.get().partitionId()
            )

    def _dealing_on(
        self, remaining_passes: int
    ) -> Callable[[tuple, pa.Table], pa.Table]:
        return lambda key, blocks: pa.table(
            self._parcels(_unpack_pieces(blocks), remaining_passes, key[1].as_py())
        )

    def _parcels(
        self, pieces: Pieces, remaining_passes: int, source_id: int
    ) -> pa.RecordBatch:
        pieces = pieces[np.argsort(pieces.lead)]
        bucket_ids = (
            pieces.lead >> _BITS_WITHIN_BUCKET
        ) // self.fan_out**remaining_passes
        bucket_offsets = run_offsets(bucket_ids)
        blocks = (
            (bucket_ids[i], source_id, *pieces[i:j].pack())
            for i, j in zip(bucket_offsets, bucket_offsets[1:])
        )
        return batch_from_rows(_SHUFFLE_BLOCK_SCHEMA, blocks)

    def _finish(self, blocks: pa.Table) -> pa.Table:
        pieces = _unpack_pieces(blocks).in_order()
        group_offsets = run_offsets(pieces.lead)
        has_multiple_docs = (
            pieces.doc_id[group_offsets[:-1]] != pieces.doc_id[group_offsets[1:] - 1]
        )
        pieces = pieces[np.repeat(has_multiple_docs, np.diff(group_offsets))]
        group_offsets = run_offsets(pieces.lead)
        window_offsets = lengths_to_offsets(pieces.length - self.depth + 1)[
            group_offsets
        ]
        span_batches = []
        for start, end in iter_row_chunks(window_offsets, _WINDOWS_PER_BLOCK):
            runs, duplicate_mask = split_by_repetition(
                pieces[group_offsets[start] : group_offsets[end]], self.depth
            )
            runs = runs[duplicate_mask]
            span_batches.append(
                batch_from_columns(_SPAN_SCHEMA, runs.doc_id, runs.origin, runs.length)
            )
        return pa.Table.from_batches(span_batches, arrow_schema(_SPAN_SCHEMA)).sort_by(
            "doc_id"
        )


def _unpack_pieces(blocks: pa.Table) -> Pieces:
    return Pieces.unpack(
        zip(blocks["numbers"].to_pylist(), blocks["content"].to_pylist())
    )


def _sample_anchor_load(
    depth: int, stride: int, rows: pa.RecordBatch
) -> pa.RecordBatch:
    content, offsets = from_binary(rows["text"])
    sample_offsets = (mix64(rows["doc_id"].to_numpy().view(np.uint64)) % stride).view(
        np.int64
    )
    sample_counts = np.maximum(
        (np.diff(offsets) - depth - sample_offsets) // stride + 1, 0
    )
    starts = np.repeat(
        offsets[:-1] + sample_offsets, sample_counts
    ) + stride * concat_ranges(0, sample_counts)
    lengths = np.full(len(starts), depth)
    runs = _find_anchor_runs(
        content[concat_ranges(starts, lengths)], lengths_to_offsets(lengths), depth
    )
    anchors, anchor_counts = value_counts(runs.anchor)
    return batch_from_columns(_ANCHOR_LOAD_SCHEMA, anchors, anchor_counts * stride)


def _build_anchored_pieces(rows: pa.RecordBatch, depth: int) -> Pieces:
    content, offsets = from_binary(rows["text"])
    runs = _find_anchor_runs(content, offsets, depth)
    span_fields = (runs.start - offsets[runs.row], runs.start, runs.count + depth - 1)
    return Pieces(
        content, runs.anchor, rows["doc_id"].to_numpy()[runs.row], *span_fields
    )


def _find_anchor_runs(
    content: np.ndarray, offsets: np.ndarray, depth: int
) -> AnchorRuns:
    """Find anchor runs in overlapping blocks to bound working memory on very long texts."""
    ngram_size = 16 if depth >= 32 else min(depth, 8)
    block_runs = []
    for block_start in range(0, max(len(content), 1), _WINDOWS_PER_BLOCK):
        block = content[block_start : block_start + _WINDOWS_PER_BLOCK + depth - 1]
        ngrams = sliding_uint64(block).astype(np.uint64)
        ngrams = (
            ngrams[:-8] * _HASH_MULTIPLIER + ngrams[8:]
            if ngram_size > 8
            else ngrams >> 64 - 8 * ngram_size
        )
        start_idx, end_idx = np.searchsorted(
            offsets, (block_start, block_start + len(block)), "right"
        )
        local_offsets = np.clip(
            offsets[start_idx - 1 : end_idx + 1] - block_start, 0, len(block)
        )
        runs = find_anchor_runs(
            ngrams * _HASH_MULTIPLIER, ngram_size, local_offsets, depth
        )
        block_runs.append(
            runs._replace(row=runs.row + start_idx - 1, start=runs.start + block_start)
        )
    return AnchorRuns(*map(np.concatenate, zip(*block_runs)))
