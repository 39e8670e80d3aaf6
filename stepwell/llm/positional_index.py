"""A positional inverted index of a corpus, stored as Parquet.

The index is partitioned by document, as in a search engine. Each row is a segment holding the term
dictionary and postings for a few megabytes of text. This distributes the posting list of even the
most frequent term across all tasks, and neither building nor searching the index needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from stepwell.llm.corpus import count_blocks, get_document_texts
from stepwell.llm.kernels.arrays import merge_spans, lengths_to_offsets
from stepwell.llm.kernels.postings import Phrases, Postings
from stepwell.llm.kernels.words import LOWER_CASE_ALPHANUMERIC, Words
from stepwell.llm.tasks import (
    batch_from_columns,
    batch_from_rows,
    map_slices,
    prepare_session,
)
from stepwell.storage.scratch import materialize, create_scratch_folder

_SEGMENT_SCHEMA = "doc_id ARRAY<BIGINT>, n_words ARRAY<BIGINT>, terms BINARY, sizes BINARY, gaps BINARY"
_MATCH_SCHEMA = "doc_id BIGINT, item_id STRING, start BIGINT, end BIGINT"

_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}
"""Keep row groups small: readers load a whole row group, and each row takes megabytes."""


class PositionalIndex:
    """A positional index stored in a directory, reusable across any number of benchmark searches.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(self.path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, *, segment_bytes: int = 4 << 20
    ) -> PositionalIndex:
        """Index all words in ``docs``, writing to the new directory ``path`` or to scratch space.

        Null text is treated as empty. Rows with a null id are dropped, duplicate ids are
        deduplicated by keeping the greatest text, and other columns are ignored.
        """
        path = str(path or f"{create_scratch_folder(docs.sparkSession)}/index")
        segments = map_slices(
            get_document_texts(docs),
            _build_index_segment,
            _SEGMENT_SCHEMA,
            segment_bytes,
        )
        segments.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return each indexed document's ``doc_id`` and ``n_words`` without reading postings."""
        return self._segments.selectExpr("inline(arrays_zip(doc_id, n_words))")

    def search(
        self,
        items: DataFrame,
        *,
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = 4 << 20,
    ) -> DataFrame:
        """Find occurrences of each item's ``text``, or of any ``window`` consecutive words of it.

        A match contains the words in order, with at most ``slop`` other words between them. The
        result has ``doc_id``, ``item_id`` as a string, and the word positions ``start`` and ``end``.
        Overlapping matches of an item are merged into one row. Items are deduplicated, and those
        without words match nothing. Items are broadcast in blocks of about ``block_bytes``, with
        one index scan per block.
        """
        if slop < 0 or (window is not None and window < 1):
            raise ValueError("window must be positive and slop must not be negative")
        spark = self._segments.sparkSession
        prepare_session(spark)
        items = items.selectExpr(
            "string(item_id) AS item_id", "string(text) AS text"
        ).distinct()
        num_blocks = count_blocks(items, block_bytes)
        match_dfs = []
        for block_id in range(num_blocks):
            block_items = items.where(
                f"pmod(xxhash64(item_id, text), {num_blocks}) = {block_id}"
            ).toArrow()
            broadcast_items = spark.sparkContext.broadcast(block_items)
            search_fn = partial(_search_segments, broadcast_items, window, slop)
            match_dfs.append(
                materialize(self._segments.mapInArrow(search_fn, _MATCH_SCHEMA))
            )
            broadcast_items.destroy()
        return reduce(DataFrame.unionByName, match_dfs)


def _build_index_segment(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(rows["text"], LOWER_CASE_ALPHANUMERIC)
    segment = (
        rows["doc_id"].to_numpy(),
        words.counts,
        *Postings.of(words.values).pack(),
    )
    return batch_from_rows(_SEGMENT_SCHEMA, [segment])


def _search_segments(
    shared: Broadcast, window: int | None, slop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    items = shared.value
    item_ids = items["item_id"].combine_chunks()
    phrases = Phrases.windows_of(
        Words.of(items["text"], LOWER_CASE_ALPHANUMERIC), window
    )
    for batch in batches:
        for doc_ids, n_words, *packed_postings in zip(*batch.columns):
            doc_offsets, spans = lengths_to_offsets(n_words.values.to_numpy()), []
            postings = Postings.unpack(*(field.as_py() for field in packed_postings))
            for phrase_idx, start, end in postings.find(phrases, slop):
                doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
                match_columns = (
                    doc_idx * len(items) + phrases.row[phrase_idx],
                    start,
                    end,
                )
                spans.append(
                    merge_spans(
                        *(
                            column[end <= doc_offsets[doc_idx + 1]]
                            for column in match_columns
                        )
                    )
                )
            if spans:
                doc_item_key, start, end = merge_spans(
                    *map(np.concatenate, zip(*spans))
                )
                doc_idx, item_idx = np.divmod(doc_item_key, len(items))
                positions = (start - doc_offsets[doc_idx], end - doc_offsets[doc_idx])
                yield batch_from_columns(
                    _MATCH_SCHEMA,
                    doc_ids.values.take(doc_idx),
                    item_ids.take(item_idx),
                    *positions,
                )
