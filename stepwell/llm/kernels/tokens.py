"""Text tokenization with a word-level cache, so repeated words are not tokenized again."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stepwell.llm.kernels.arrays import (
    lengths_to_offsets,
    find_sorted_indices,
    concat_ranges,
)
from stepwell.llm.kernels.words import Words, hash_strings

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 8192
_PROBE_TEXT = (
    " It's  a\tNew York test,\r\n\nwith 12 345 naïve words . . ΟΔΟΣ \u0301x\v日本 語\f"
)


class CachingEncoder:
    """Tokenizer wrapper with a bounded cache of token ids per word.

    A tokenizer that discards whitespace encodes a word the same way in any context, which is
    detected with a probe text. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str, most_words: int = 2_000_000) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._most_words = most_words
        self._forget()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array([_PROBE_TEXT, *added_tokens])
        self.is_word_wise = all(
            map(np.array_equal, self._by_word(probes), self._whole(probes))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. No special tokens are added."""
        return self._by_word(texts) if self.is_word_wise else self._whole(texts)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts.slice(start, _WORDS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        ids = pa.concat_arrays(chunks)
        return ids.flatten().to_numpy(), lengths_to_offsets(
            ids.value_lengths().to_numpy()
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        encoded = words.values.dictionary_encode()
        entries = self._entries_for(encoded.dictionary)
        starts = self._offsets[entries]
        codes = encoded.indices.to_numpy()
        lengths = (self._offsets[entries + 1] - starts)[codes]
        return (
            self._ids[concat_ranges(starts[codes], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _entries_for(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, tokenizing and inserting cache misses."""
        if len(self._words) + len(words) > self._most_words:
            self._forget()
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        hashes, words = hashes[order], words.take(order)
        entries = find_sorted_indices(self._hashes, hashes)
        hits = np.flatnonzero(entries >= 0)
        entries[hits] = self._entries[entries[hits]]
        is_collision = pc.not_equal(self._words.take(entries[hits]), words.take(hits))
        entries[hits[is_collision.to_numpy(zero_copy_only=False)]] = -1

        misses = np.flatnonzero(entries < 0)
        entries[misses] = len(self._words) + np.arange(len(misses))
        ids, offsets = self._whole(words.take(misses))
        insert_positions = np.searchsorted(self._hashes, hashes[misses])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[misses])
        self._entries = np.insert(self._entries, insert_positions, entries[misses])
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._offsets = np.append(self._offsets, len(self._ids) + offsets[1:])
        self._ids = np.append(self._ids, ids)
        in_input_order = np.empty_like(entries)
        in_input_order[order] = entries
        return in_input_order

    def _forget(self) -> None:
        self._hashes, self._entries = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._words = pa.array([], pa.string())
        self._ids, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> CachingEncoder:
    """Return this worker process's encoder, whose word cache is reused across tasks."""
    # Each task gets one core, so stop the tokenizer from starting a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)
