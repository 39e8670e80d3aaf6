"""Fixed-depth radix sort of text suffixes, used to find duplicate substrings."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from stepwell.llm.kernels.arrays import (
    compress,
    decompress,
    lengths_to_offsets,
    pack_integers,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    unpack_integers,
)
from stepwell.llm.kernels.words import sliding_uint64


@dataclass(frozen=True)
class Pieces:
    """Byte spans of ``content``, each taken from byte offset ``origin`` of a document.

    A piece represents all the sliding windows it contains. ``lead`` is their leading radix sort
    key, and can be any value that is guaranteed to be the same for identical windows.
    """

    content: np.ndarray
    lead: np.ndarray
    doc_id: np.ndarray
    origin: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> Pieces:
        columns = (self.lead, self.doc_id, self.origin, self.start, self.length)
        return Pieces(self.content, *(column[index] for column in columns))

    def in_order(self) -> Pieces:
        """Return the pieces sorted by ``lead``, then ``doc_id``."""
        return self[np.lexsort((self.doc_id, self.lead))]

    def texts(self) -> list[memoryview]:
        """Return the bytes of each piece."""
        content = memoryview(self.content)
        ends = (self.start + self.length).tolist()
        return [content[start:end] for start, end in zip(self.start.tolist(), ends)]

    def pack(self) -> tuple[bytes, bytes]:
        """Serialize and compress the metadata and content of the pieces for a shuffle."""
        metadata = (
            np.diff(self.lead, prepend=0),
            self.doc_id,
            self.origin,
            self.length,
        )
        return pack_integers(np.concatenate(metadata)), compress(b"".join(self.texts()))

    @classmethod
    def unpack(cls, payloads: Iterable[tuple[bytes, bytes]]) -> Pieces:
        """Deserialize and concatenate multiple outputs of :meth:`pack`."""
        metadata, contents = [], []
        for packed_metadata, packed_content in payloads:
            columns = unpack_integers(packed_metadata).reshape(4, -1)
            metadata.append((np.cumsum(columns[0]), *columns[1:]))
            contents.append(decompress(packed_content))
        lead, doc_id, origin, length = map(np.concatenate, zip(*metadata))
        return cls(
            np.concatenate(contents),
            lead,
            doc_id,
            origin,
            lengths_to_offsets(length)[:-1],
            length,
        )


def split_by_repetition(pieces: Pieces, depth: int) -> tuple[Pieces, np.ndarray]:
    """Split sorted pieces into runs of duplicate or non-duplicate windows, and flag each run.

    A window of ``depth`` bytes is a duplicate if it also occurs in a piece with a lower ``doc_id``.
    """
    window_counts = pieces.length - depth + 1
    piece_indices = offsets_to_row_indices(lengths_to_offsets(window_counts))
    window_offsets = concat_ranges(0, window_counts)
    digits = sliding_uint64(np.frombuffer(b"".join(pieces.texts()), np.uint8)).astype(
        np.uint64
    )
    positions = lengths_to_offsets(pieces.length)[piece_indices] + window_offsets
    groups = offsets_to_row_indices(run_offsets(pieces.lead))[piece_indices]

    is_duplicate = np.zeros(len(digits), bool)
    is_duplicate[
        _find_duplicate_suffixes(
            digits, positions, pieces.doc_id[piece_indices], groups, depth
        )
    ] = True
    is_duplicate = is_duplicate[positions]
    runs = run_offsets(piece_indices, is_duplicate)
    parents = pieces[piece_indices[runs[:-1]]]
    shift = window_offsets[runs[:-1]]
    spans = (parents.origin + shift, parents.start + shift, np.diff(runs) + depth - 1)
    return (
        Pieces(parents.content, parents.lead, parents.doc_id, *spans),
        is_duplicate[runs[:-1]],
    )


def _find_duplicate_suffixes(
    digits: np.ndarray,
    positions: np.ndarray,
    doc_ids: np.ndarray,
    groups: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return the positions of suffixes whose first ``depth`` bytes occur in an earlier document.

    Each pass sorts the groups of suffixes with a common prefix by their next few bytes. The sort is
    stable, so groups stay ordered by document, and single-document groups can be pruned.
    """
    min_doc_ids, prefix_length = doc_ids, 0
    while prefix_length < depth and len(positions):
        width = min(depth - prefix_length, (63 - int(groups[-1]).bit_length()) // 8)
        keys = groups << 8 * width | (
            digits[prefix_length:][positions] >> 64 - 8 * width
        ).view(np.int64)
        order = np.argsort(keys, kind="stable")
        runs = run_offsets(keys[order])
        first_doc = doc_ids[order[runs[:-1]]]
        last_doc = doc_ids[order[runs[1:] - 1]]
        multi_doc_groups = np.flatnonzero(first_doc != last_doc)
        sizes = runs[multi_doc_groups + 1] - runs[multi_doc_groups]
        order = order[concat_ranges(runs[multi_doc_groups], sizes)]
        positions = positions[order]
        doc_ids = doc_ids[order]
        groups = np.repeat(multi_doc_groups, sizes)
        min_doc_ids = np.repeat(first_doc[multi_doc_groups], sizes)
        prefix_length += width
    return positions[doc_ids != min_doc_ids]
