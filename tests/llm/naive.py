"""Naive reference implementations of the exact operators, used to verify their results."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWERCASE_TABLE)
    )


def remove_repeated_spans(sequences, window):
    """Return the retained items and removed spans for each ID. Sequences are bytes or tuples."""
    seen_ngrams, result = set(), {}
    for doc_id, items in sorted(sequences.items()):
        ngrams = [
            items[start : start + window] for start in range(len(items) - window + 1)
        ]
        duplicate_mask = bytearray(len(items))
        for start, ngram in enumerate(ngrams):
            if ngram in seen_ngrams:
                duplicate_mask[start : start + window] = b"\1" * window
        seen_ngrams.update(ngrams)
        retained = type(items)(
            item
            for item, is_duplicate in zip(items, duplicate_mask)
            if not is_duplicate
        )
        result[doc_id] = retained, [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ]
    return result


def jaccard_components(texts, threshold=0.8, shingle_size=5):
    """Return the shingle count, connected component and degree for each ID."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    neighbors = defaultdict(set)
    min_similarity = Fraction(str(threshold))
    for doc_id, text in texts.items():
        words = tuple(split_words((text or "").translate(_LOWERCASE_TABLE)))
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingle_sets[doc_id] = shingles = {
            words[start : start + shingle_size] for start in starts
        }
        for other_id, overlap in Counter(
            d for shingle in shingles for d in inverted_index[shingle]
        ).items():
            if (
                Fraction(overlap, len(shingles) + len(shingle_sets[other_id]) - overlap)
                >= min_similarity
            ):
                neighbors[doc_id].add(other_id)
                neighbors[other_id].add(doc_id)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    component = {}
    for root in sorted(texts):
        stack = [root]
        while stack:
            doc_id = stack.pop()
            if doc_id not in component:
                component[doc_id] = root
                stack += neighbors[doc_id]
    return {
        doc_id: (len(shingle_sets[doc_id]), component[doc_id], len(neighbors[doc_id]))
        for doc_id in texts
    }


def compute_contamination(texts, items, window=10, slop=0):
    """Return the word count, contaminated word count and matching item IDs for each ID."""
    phrases_by_first_word = defaultdict(list)
    for item_id, text in items:
        words = split_terms(text)
        for start in range(max(len(words) - window + 1, 1)) if words else ():
            phrases_by_first_word[words[start]].append(
                (item_id, words[start : start + window])
            )
    result = {}
    for doc_id, text in texts.items():
        words = split_terms(text)
        matched_positions = set()
        item_ids = set()
        for start, word in enumerate(words):
            for item_id, phrase in phrases_by_first_word.get(word, ()):
                length = _matched_length(
                    phrase, words[start : start + len(phrase) + slop]
                )
                matched_positions.update(range(start, start + length))
                if length and item_id is not None:
                    item_ids.add(str(item_id))
        result[doc_id] = len(words), len(matched_positions), sorted(item_ids)
    return result


def base_statistics(text):
    """Count words, their code points, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _matched_length(phrase, words):
    match_count = 0
    for position, word in enumerate(words):
        match_count += word == phrase[match_count]
        if match_count == len(phrase):
            return position + 1
    return 0
