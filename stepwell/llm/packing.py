"""Pack tokenized documents into training sequences with minimal truncation.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Documents are hash-partitioned into shards by id and text, which mixes sources and
makes the result independent of input partitioning and retries. Each shard is tokenized and fed to
an online best-fit packer, so the text is shuffled once and the token ids are not shuffled at all.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.llm.corpus import count_blocks
from stepwell.llm.kernels.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_binary,
)
from stepwell.llm.kernels.best_fit import BestFitPacker
from stepwell.llm.kernels.tokens import encoder_for
from stepwell.llm.tasks import batch_from_columns, prepare_session, iter_text_slices

_PIECES_SCHEMA = (
    "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY, "
    "sequence_id BIGINT, offset BIGINT"
)
_TOKENISING_SLICE_BYTES = 3 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = 4096,
    *,
    open_bins: int = 256,
    lookahead: int = 1024,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Split documents into pieces and assign each to a sequence of at most ``capacity`` tokens.

    Each text is encoded with the ``tokenizers`` file at ``tokenizer_path`` and terminated with
    ``eos_token_id``. The result has one row per piece: ``doc_id``, ``piece``, its ``start`` in the
    document, its ``length``, its ``ids`` as little-endian unsigned 32-bit integers, ``sequence_id``
    and its ``offset`` in that sequence.

    At most ``open_bins`` sequences are open at once. Pieces are packed in batches of ``lookahead``,
    longest first; a lookahead of 1 packs them in arrival order. Ties between sequences go to the
    one that has waited longest.

    Null text is treated as empty and produces one token. All rows are packed, including those with
    null or duplicate ids. Other columns are ignored, and empty input gives empty output.
    """
    if min(capacity, open_bins, lookahead) < 1:
        raise ValueError("capacity, open_bins and lookahead must be positive")
    prepare_session(docs.sparkSession)
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    packer = _SequencePacker(
        broadcast_definition, eos_token_id, capacity, open_bins, lookahead
    )
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    num_shards = count_blocks(texts, shard_bytes)
    return (
        texts.selectExpr("*", "xxhash64(doc_id, text) AS turn")
        .selectExpr("*", f"pmod(turn, {num_shards}) AS shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: packer.pack(shard), _PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with its ``length`` and ``ids``, plus the
    pieces' ``doc_ids`` and ``offsets``, which mark where a trainer should reset attention.
    """
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
        )
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, binary(''), (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


@dataclass(frozen=True)
class _SequencePacker:
    definition: Broadcast
    end_id: int
    capacity: int
    open_bins: int
    lookahead: int

    def pack(self, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        ids, doc_lengths = self._tokenise(shard)
        piece_counts = -(-doc_lengths // self.capacity)
        row = offsets_to_row_indices(lengths_to_offsets(piece_counts))
        piece = concat_ranges(0, piece_counts)
        start = piece * self.capacity
        length = np.minimum(doc_lengths[row] - start, self.capacity)

        order = np.lexsort((-length, np.arange(len(length)) // self.lookahead))
        packer = BestFitPacker(self.capacity, self.open_bins)
        placements = np.empty((len(length), 2), np.int64)
        placements[order] = [packer.place(size) for size in length[order].tolist()]
        sequence_id = (shard["shard"][0].as_py() << 32) + placements[:, 0]
        offset = placements[:, 1]
        doc_id = shard["doc_id"].combine_chunks().take(row)
        ids = to_binary(ids, lengths_to_offsets(length))
        return pa.table(
            batch_from_columns(
                _PIECES_SCHEMA, doc_id, piece, start, length, ids, sequence_id, offset
            )
        )

    def _tokenise(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        encoder = encoder_for(self.definition.value)
        ids = []
        doc_lengths = []
        for batch in iter_text_slices(shard.to_batches(), _TOKENISING_SLICE_BYTES):
            batch_ids, offsets = encoder.encode(batch["text"])
            ids.append(np.insert(batch_ids, offsets[1:], self.end_id))
            doc_lengths.append(np.diff(offsets) + 1)
        return np.concatenate(ids, dtype="<u4"), np.concatenate(doc_lengths)
