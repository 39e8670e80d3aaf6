"""Positional inverted index for a single segment, with phrase search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stepwell.llm.kernels.arrays import (
    compress,
    decompress,
    from_binary,
    lengths_to_offsets,
    pack_integers,
    concat_ranges,
    offsets_to_row_indices,
    iter_row_chunks,
    to_binary,
    unpack_integers,
)
from stepwell.llm.kernels.words import Words

_POSITION_BITS = 32
_CANDIDATE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class Phrases:
    """Dictionary-encoded phrases. Each begins at ``start`` in ``codes``, which index ``terms``."""

    terms: pa.Array
    codes: np.ndarray
    row: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def windows_of(cls, words: Words, window: int | None) -> Phrases:
        """Build one phrase per sliding window of ``window`` words.

        A non-empty text is a single phrase if it is shorter than that or ``window`` is ``None``.
        """
        length = words.counts if window is None else np.minimum(words.counts, window)
        counts = np.where(length > 0, words.counts - length + 1, 0)
        row = offsets_to_row_indices(lengths_to_offsets(counts))
        encoded = pc.dictionary_encode(words.values)
        start = concat_ranges(words.offsets[:-1], counts)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), row, start, length[row]
        )


class Postings:
    """Posting lists holding the positions of each term in ascending order."""

    def __init__(
        self, terms: pa.Array, frequencies: np.ndarray, positions: np.ndarray
    ) -> None:
        self.terms = terms
        self.frequencies = frequencies
        self.positions = positions
        self._lists = lengths_to_offsets(frequencies)
        keys = offsets_to_row_indices(self._lists) << _POSITION_BITS | positions
        self._keys = np.append(keys, np.iinfo(np.int64).max)

    @classmethod
    def of(cls, words: pa.Array) -> Postings:
        """Build an inverted index from a sequence of words."""
        encoded = pc.dictionary_encode(words)
        codes = encoded.indices.to_numpy().astype(np.int64)
        keys = np.sort(codes << _POSITION_BITS | np.arange(len(codes)))
        return cls(
            encoded.dictionary, np.bincount(codes), keys & (1 << _POSITION_BITS) - 1
        )

    def pack(self) -> tuple[bytes, bytes, bytes]:
        """Serialize and compress the terms, their lengths and frequencies, and position deltas."""
        term_bytes, offsets = from_binary(self.terms)
        sizes = np.concatenate((np.diff(offsets), self.frequencies))
        deltas = np.diff(self.positions, prepend=0) % max(len(self.positions), 1)
        return compress(term_bytes), pack_integers(sizes), pack_integers(deltas)

    @classmethod
    def unpack(
        cls, packed_terms: bytes, packed_sizes: bytes, packed_deltas: bytes
    ) -> Postings:
        """Deserialize the output of :meth:`pack`."""
        lengths, frequencies = np.split(unpack_integers(packed_sizes), 2)
        terms = to_binary(decompress(packed_terms), lengths_to_offsets(lengths)).view(
            pa.string()
        )
        deltas = unpack_integers(packed_deltas)
        return cls(terms, frequencies, np.cumsum(deltas) % max(len(deltas), 1))

    def find(self, phrases: Phrases, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of matches as arrays of phrase index, start and exclusive end position.

        A match has the phrase's terms in order, with at most ``slop`` other words among them.
        """
        codes = (
            pc.index_in(phrases.terms, self.terms)
            .fill_null(-1)
            .to_numpy()[phrases.codes]
        )
        cum_missing = lengths_to_offsets(codes < 0)
        matchable = np.flatnonzero(
            cum_missing[phrases.start + phrases.length] == cum_missing[phrases.start]
        )
        for length in np.unique(phrases.length[matchable]):
            selected = matchable[phrases.length[matchable] == length]
            terms = codes[phrases.start[selected, None] + np.arange(length)].astype(
                np.int64
            )
            candidate_offsets = lengths_to_offsets(self.frequencies[terms].min(axis=1))
            for first, last in iter_row_chunks(
                candidate_offsets, _CANDIDATE_BATCH_SIZE // (slop + 1)
            ):
                phrase, start = self._intersect(terms[first:last], slop)
                end = start + length
                if slop:
                    phrase, start, end = self._chain(
                        terms[first:last], phrase, start, slop
                    )
                yield selected[first + phrase], start, end

    def _intersect(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Intersect each phrase's posting lists, rarest first, aligned by offset in the phrase."""
        by_frequency = np.argsort(self.frequencies[terms], axis=1, kind="stable")
        rarest = terms[np.arange(len(terms)), by_frequency[:, 0]]
        phrase = np.repeat(np.arange(len(terms)), self.frequencies[rarest])
        start = self.positions[
            concat_ranges(self._lists[rarest], self.frequencies[rarest])
        ]
        start = start - by_frequency[phrase, 0]
        for rank in range(1, terms.shape[1]):
            offset = by_frequency[phrase, rank]
            is_match = (
                self._next(terms[phrase, offset], start + offset - slop)
                <= start + offset + slop
            )
            phrase, start = phrase[is_match], start[is_match]
        return phrase, start

    def _chain(
        self, terms: np.ndarray, phrase: np.ndarray, max_start: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Verify proximity matches by matching the terms in order from each candidate start."""
        start_counts = np.full(len(phrase), slop + 1)
        phrase = np.repeat(phrase, start_counts)
        start = concat_ranges(max_start - slop, start_counts)
        position = start - 1
        for offset in range(terms.shape[1]):
            position = self._next(terms[phrase, offset], position + 1)
            within_slop = position <= start + offset + (slop if offset else 0)
            phrase = phrase[within_slop]
            start = start[within_slop]
            position = position[within_slop]
        return phrase, start, position + 1

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one.

        If there is none, the result is far past the end of the segment.
        """
        base = terms << _POSITION_BITS
        return (
            self._keys[np.searchsorted(self._keys, base + np.maximum(positions, 0))]
            - base
        )
