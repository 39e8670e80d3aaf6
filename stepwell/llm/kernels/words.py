"""Word splitting, and hashing of words and word n-grams."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stepwell.llm.kernels.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    to_binary,
)

_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()

_WORD_BATCH_SIZE = 1 << 13
"""Small enough for a batch's working arrays to fit in the CPU cache."""

LOWER_CASE = bytes.maketrans(_UPPER, _LOWER)
"""Translation table that lowercases ASCII letters."""

LOWER_CASE_ALPHANUMERIC = bytes.maketrans(
    _UPPER + _NON_ALPHANUMERIC, _LOWER + b" " * len(_NON_ALPHANUMERIC)
)
"""Like ``LOWER_CASE``, but also replaces non-alphanumeric ASCII characters with spaces."""


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, with the offset of each text's first word."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes | None = None) -> Words:
        """Split texts on ASCII whitespace after applying the optional ``translation_table``."""
        split_texts = pc.ascii_split_whitespace(
            translate_bytes(texts, translation_table)
        )
        values = split_texts.flatten()
        is_word = pc.binary_length(values).to_numpy() > 0
        return cls(
            values.filter(is_word),
            lengths_to_offsets(is_word)[split_texts.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.values, seed)


def translate_bytes(texts: pa.Array, translation_table: bytes | None) -> pa.Array:
    """Map each byte through a translation table. Null texts become empty."""
    content, offsets = from_binary(texts)
    if translation_table:
        content = np.frombuffer(
            content.tobytes().translate(translation_table), np.uint8
        )
    return to_binary(content, offsets).view(pa.string())


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes with U+FFFD. Validation is faster in Arrow than in Spark."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [text and text.decode(errors="replace") for text in raw_texts], texts.type
        )
    return texts


def sliding_uint64(content: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a big-endian integer, zero-padded at the end."""
    padded = np.concatenate((content, np.zeros(8, np.uint8)))
    return np.ndarray(len(content), ">u8", padded, strides=(1,))


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    content, offsets = from_binary(strings)
    lengths = np.diff(offsets)
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    excess_bytes = np.maximum(
        chunk_offsets + 8 - np.repeat(lengths, chunk_counts), 0
    ).astype(np.uint64)
    values = (
        sliding_uint64(content)[np.repeat(offsets[:-1], chunk_counts) + chunk_offsets]
        >> 8 * excess_bytes
    )
    chunk_hashes = mix64(
        mix64(values + np.uint64(seed)) + chunk_offsets.view(np.uint64)
    )
    return mix64(
        row_sums(chunk_hashes, lengths_to_offsets(chunk_counts), np.uint64)
        + lengths.view(np.uint64)
    )


def hash_alphanumeric_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and offsets of ``Words.of(texts, LOWER_CASE_ALPHANUMERIC)``.

    Words are hashed directly from the text buffer, which is cheaper if the strings are not needed.
    """
    content, offsets = from_binary(translate_bytes(texts, LOWER_CASE_ALPHANUMERIC))
    in_word = content != ord(" ")
    is_continuation = np.zeros(len(content) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    lengths = np.flatnonzero(in_word & ~is_continuation[1:]) + 1 - starts
    byte_windows = sliding_uint64(content)
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _WORD_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WORD_BATCH_SIZE)
        hashes[batch] = _hash_spans(byte_windows, starts[batch], lengths[batch])
    return hashes, np.searchsorted(starts, offsets)


def _hash_spans(
    byte_windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty spans like :func:`hash_strings`, given the text's :func:`sliding_uint64`."""

    def hash_chunks(spans: np.ndarray | slice, chunk_offsets: np.ndarray) -> np.ndarray:
        excess_bytes = np.maximum(chunk_offsets + 8 - lengths[spans], 0).view(np.uint64)
        return mix64(
            mix64(byte_windows[starts[spans] + chunk_offsets] >> 8 * excess_bytes)
            + chunk_offsets.view(np.uint64)
        )

    sums = hash_chunks(slice(None), np.zeros(1, np.int64))
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    tail_hashes = hash_chunks(
        np.repeat(long_spans, tail_counts), 8 * concat_ranges(1, tail_counts)
    )
    sums[long_spans] += row_sums(
        tail_hashes, lengths_to_offsets(tail_counts), np.uint64
    )
    return mix64(sums + lengths.view(np.uint64))


def hash_ngrams(hashes: np.ndarray, length: int, current_length: int = 1) -> np.ndarray:
    """Hash every n-gram of ``length`` items, given the hashes of n-grams of ``current_length``."""
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        current_length += step
    return mix64(hashes)


def window_starts(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and flat start of every window of ``length`` items within a row."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    return offsets_to_row_indices(lengths_to_offsets(counts)), concat_ranges(
        offsets[:-1], counts
    )


def repeated_window_mask(
    hashes: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Flag the words covered by an n-gram of ``length`` words that repeats within the same text."""
    rows, starts = window_starts(offsets, length)
    keys = hash_ngrams(hashes, length)[starts] + rows.view(np.uint64)
    order = np.argsort(keys)
    counts = np.diff(run_offsets(keys[order]))
    repeated_starts = starts[order[np.repeat(counts > 1, counts)]]
    mask = np.zeros(len(hashes), bool)
    for shift in range(length):
        mask[repeated_starts + shift] = True
    return mask
