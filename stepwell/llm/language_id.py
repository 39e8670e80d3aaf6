"""Hierarchical language identification: predict the family, then the language within it.

Each stage uses one-vs-one classification with linear SVMs over hashed byte n-grams. A classifier
trained on just two similar languages can focus on the features that distinguish them, and the
second stage only evaluates the classifiers of the predicted family.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.llm.corpus import sample_by_label
from stepwell.llm.kernels.arrays import (
    from_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    sigmoid,
)
from stepwell.llm.kernels.linear import FEATURE_BITS, SparseRows, fit_svm
from stepwell.llm.kernels.words import translate_bytes
from stepwell.llm.tasks import annotate, batch_from_rows, prepare_session
from stepwell.storage.scratch import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by family. Unlisted labels are grouped into one additional family.
LANGUAGE_FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
    "Uralic": ("et", "fi", "hu"),
}

_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_LETTERS_ONLY = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_NGRAM_SIZES = (2, 3, 4)
_SNIPPET_LENGTHS = (10, 10, 20, 20, 40, 40, 80, 160)
_CONFIDENCE_PER_MARGIN = 3.0
_CLASSIFIER_LABELS_SCHEMA = "duel INT, label STRING, sign INT"
_CLASSIFIER_WEIGHTS_SCHEMA = "duel INT, weights BINARY"

Languages = tuple[str, ...]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted language ``families``, with one-vs-one SVM weights per class pair in ``duels``."""

    families: Sequence[Languages]
    duels: Mapping[tuple[Languages, Languages], np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
        docs_per_language: int = 1000,
        cost: float = 1.0,
    ) -> LanguageIdentifier:
        """Train on ``text`` and ``lang``, using up to ``docs_per_language`` documents per language.

        The training examples are eight snippets from pseudo-random positions in each text, since
        short texts are the hardest to classify. Binary classifiers are fitted in parallel tasks.
        Rows with no id, no language or no letters are ignored.
        """
        spark = docs.sparkSession
        labels = docs.selectExpr("doc_id", "string(lang) AS label")
        sample = sample_by_label(docs, labels, docs_per_language)
        start_expr = (
            "1 + pmod(xxhash64(doc_id, turn), greatest(length(text) - size + 1, 1))"
        )
        snippets = materialize(
            sample.selectExpr(
                "*", f"posexplode(array{_SNIPPET_LENGTHS}) AS (turn, size)"
            )
            .selectExpr(
                "doc_id",
                "turn",
                "label",
                f"substr(text, int({start_expr}), size) AS text",
            )
            .where(F.col("text").rlike(r"\p{L}"))
        )
        languages = [row.label for row in snippets.select("label").distinct().collect()]
        observed_families = _group_by_family(languages, families)
        pairs = [
            pair
            for classes in _build_classification_stages(observed_families)
            for pair in combinations(classes, 2)
        ]
        classifier_labels = [
            (classifier_id, language, sign)
            for classifier_id, pair in enumerate(pairs)
            for group, sign in zip(pair, (1, -1))
            for language in group
        ]
        prepare_session(spark)
        classifier_labels = spark.createDataFrame(
            pa.table(batch_from_rows(_CLASSIFIER_LABELS_SCHEMA, classifier_labels))
        )
        weight_rows = (
            snippets.join(F.broadcast(classifier_labels), "label")
            .repartition(max(len(pairs), 1), "duel")
            .groupBy("duel")
            .applyInArrow(
                lambda examples: _fit_binary_classifier(examples, cost),
                _CLASSIFIER_WEIGHTS_SCHEMA,
            )
            .collect()
        )
        return cls(
            observed_families,
            {pairs[row.duel]: np.frombuffer(row.weights, "f4") for row in weight_rows},
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based on the full ``text``.

        Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model
        has no languages. Ties are broken alphabetically. All rows are returned, including
        duplicates, and existing columns with those two names are overwritten.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return annotate(
            docs,
            lambda texts: broadcast_model.value.predict(texts),
            "lang_pred STRING, score DOUBLE",
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and confidence score for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.families:
            return languages, scores
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        features = _extract_ngram_features(texts)
        predicted_family, family_confidence = self._play(self.families, features)
        for family_index, classes in enumerate(
            _build_classification_stages(self.families)[1:]
        ):
            rows = np.flatnonzero(has_letter & (predicted_family == family_index))
            predicted_language, confidence = self._play(classes, features.take(rows))
            languages[rows] = np.array(self.families[family_index], object)[
                predicted_language
            ]
            scores[rows] = family_confidence[rows] * confidence
        return languages, scores

    def _play(
        self, classes: Sequence[Languages], features: SparseRows
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's class with the highest minimum pairwise margin, and its confidence."""
        min_margins = np.full((len(classes), len(features)), np.inf)
        for i, j in combinations(range(len(classes)), 2):
            margin = features.dot(self.duels[classes[i], classes[j]])
            min_margins[i] = np.minimum(min_margins[i], margin)
            min_margins[j] = np.minimum(min_margins[j], -margin)
        return min_margins.argmax(axis=0), sigmoid(
            _CONFIDENCE_PER_MARGIN * min_margins.max(axis=0)
        )


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[Languages]:
    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    members = defaultdict(list)
    for language in sorted(languages):
        members[family_by_language.get(language)].append(language)
    return [tuple(family) for family in members.values()]


def _build_classification_stages(
    families: Sequence[Languages],
) -> list[Sequence[Languages]]:
    """Return the classes of the family-level stage, followed by the classes within each family."""
    return [families, *([(language,) for language in family] for family in families)]


def _extract_ngram_features(texts: pa.Array) -> SparseRows:
    """Extract hashed byte n-grams of the lowercased letters, scaled by ``1 / sqrt(n-gram count)``.

    This scaling lets margins grow with the amount of evidence, so long texts get confident scores.
    """
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(texts), "   ", "")
    content, offsets = from_binary(translate_bytes(padded, _LETTERS_ONLY))
    byte_windows = np.ndarray(len(content) - 3, "<u4", content, strides=(1,))
    is_ngram_start = np.append(byte_windows & 0xFFFF != 0x2020, [False] * 3)
    byte_windows = byte_windows[is_ngram_start[:-3]]
    columns = np.empty((len(byte_windows), len(_NGRAM_SIZES)), np.int32)
    for i, length in enumerate(_NGRAM_SIZES):
        ngrams = byte_windows & (1 << 8 * length) - 1
        columns[:, i] = ngrams * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS
    counts = np.add.reduceat(is_ngram_start, offsets[:-1], dtype=np.int64) * len(
        _NGRAM_SIZES
    )
    scale = np.maximum(counts, 1).astype(np.float32) ** -0.5
    return SparseRows(
        columns.ravel(), np.repeat(scale, counts), lengths_to_offsets(counts)
    )


def _fit_binary_classifier(examples: pa.Table, cost: float) -> pa.Table:
    examples = examples.sort_by([("doc_id", "ascending"), ("turn", "ascending")])
    ngrams = _extract_ngram_features(examples["text"].combine_chunks())
    ngram_counts = SparseRows.counting(
        offsets_to_row_indices(ngrams.offsets), ngrams.columns, len(ngrams)
    )
    scale = ngrams.values[ngrams.offsets[offsets_to_row_indices(ngram_counts.offsets)]]
    features = SparseRows(
        ngram_counts.columns, ngram_counts.values * scale, ngram_counts.offsets
    )
    weights = fit_svm(features, examples["sign"].to_numpy(), cost)
    return pa.table(
        batch_from_rows(
            _CLASSIFIER_WEIGHTS_SCHEMA,
            [(examples["duel"][0].as_py(), weights.tobytes())],
        )
    )
