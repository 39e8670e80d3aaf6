"""Remove byte or word spans from document texts."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.llm.kernels.arrays import (
    from_binary,
    merge_spans,
    lengths_to_offsets,
    row_sums,
    to_binary,
)
from stepwell.llm.tasks import batch_from_columns, map_slices

_SPAN_REMOVAL_SCHEMA = "doc_id BIGINT, n_units BIGINT, n_removed BIGINT, kept BINARY, start ARRAY<INT>, end ARRAY<INT>"


def remove_spans(
    texts_df: DataFrame, spans_df: DataFrame, *, of_words: bool
) -> DataFrame:
    """Remove the spans in ``spans_df`` (``doc_id``, ``origin``, ``length``) from each text.

    The result has ``doc_id``, ``n_units``, ``n_removed``, the remaining bytes in ``kept`` and the
    merged ``removed_spans``. Removing a word also removes its trailing whitespace.
    """
    doc_spans_df = spans_df.groupBy("doc_id").agg(
        F.expr("collect_list(struct(origin, length)) AS spans")
    )
    # Force a sort-merge join: spans grow with the corpus and are far larger in memory than on disk,
    # so they must never be broadcast.
    joined_df = texts_df.join(doc_spans_df.hint("merge"), "doc_id", "left")
    result_df = map_slices(
        joined_df, partial(_remove_spans_from_batch, of_words), _SPAN_REMOVAL_SCHEMA
    )
    return result_df.selectExpr(
        "* EXCEPT (start, end)", "arrays_zip(start, end) AS removed_spans"
    )


def _remove_spans_from_batch(of_words: bool, rows: pa.RecordBatch) -> pa.RecordBatch:
    content, offsets = from_binary(rows["text"])
    origins, lengths = (field.to_numpy() for field in rows["spans"].flatten().flatten())
    row_indices = pc.list_parent_indices(rows["spans"]).to_numpy()
    row_indices, starts, ends = merge_spans(row_indices, origins, origins + lengths)
    if of_words:
        word_starts = _find_word_starts(content, offsets)
        unit_offsets = np.searchsorted(word_starts, offsets)
        byte_starts = word_starts[unit_offsets[row_indices] + starts]
        byte_ends = np.minimum(
            word_starts[unit_offsets[row_indices] + ends], offsets[row_indices + 1]
        )
    else:
        unit_offsets = offsets
        byte_starts = offsets[row_indices] + starts
        byte_ends = offsets[row_indices] + ends
    boundaries = np.concatenate(
        ([0], np.column_stack((byte_starts, byte_ends)).ravel(), [len(content)])
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
    return batch_from_columns(
        _SPAN_REMOVAL_SCHEMA,
        rows["doc_id"],
        np.diff(unit_offsets),
        row_sums(ends - starts, span_offsets),
        to_binary(
            content[keep_mask],
            offsets
            - lengths_to_offsets(row_sums(byte_ends - byte_starts, span_offsets)),
        ),
        pa.ListArray.from_arrays(span_offsets, starts.astype(np.int32)),
        pa.ListArray.from_arrays(span_offsets, ends.astype(np.int32)),
    )


def _find_word_starts(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each word, followed by ``len(content)`` as a sentinel."""
    is_whitespace = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
    can_start_word = np.append(True, is_whitespace)
    can_start_word[offsets] = True
    return np.flatnonzero(can_start_word & np.append(~is_whitespace, True))
