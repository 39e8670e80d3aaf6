"""Per-document text statistics: word, line, symbol and repetition counts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stepwell.llm.kernels.arrays import from_binary, row_sums, value_counts
from stepwell.llm.kernels.words import Words, repeated_window_mask

STATISTIC_DESCRIPTIONS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of three that the text holds more than once",
    "n_lines": "lines with a word",
    "n_upper": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
    "n_marks": "exclamation and question marks",
    "n_stops": "full stops and commas",
}

_COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_upper": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_marks": "!?",
    "n_stops": ".,",
}


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute every statistic in :data:`STATISTIC_DESCRIPTIONS` per text. Lines are split on LF."""
    words = Words.of(texts)
    repeated_mask = repeated_window_mask(words.hashes(), words.offsets, 3)
    stats = {
        "n_words": words.counts,
        "word_chars": row_sums(pc.utf8_length(words.values).to_numpy(), words.offsets),
        "n_repeat_words": row_sums(repeated_mask, words.offsets),
        **_count_lines(texts),
    }
    content, offsets = from_binary(texts)
    byte_arrays = np.split(content, offsets[1:-1])
    byte_counts = np.array([np.bincount(text, minlength=256) for text in byte_arrays])
    for name, characters in _COUNTED_CHARACTERS.items():
        stats[name] = byte_counts[:, list(characters.encode())].sum(axis=1)
    return {name: stats[name] for name in STATISTIC_DESCRIPTIONS}


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    row_indices = pc.list_parent_indices(lines_per_text).to_numpy()[has_word]
    line_codes = lines.dictionary_encode().indices.to_numpy()[has_word]
    distinct_keys, _ = value_counts(row_indices << 32 | line_codes)
    n_lines = np.bincount(row_indices, minlength=len(texts))
    n_distinct = np.bincount(distinct_keys >> 32, minlength=len(texts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
