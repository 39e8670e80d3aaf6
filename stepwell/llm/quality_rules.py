"""Quality rules learned as gradient-boosted trees over text statistics.

The trees learn the thresholds that heuristic filters set by hand. Monotonic constraints keep the
rules as predictable as those filters: more symbols or more repetition can never make a text pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stepwell.llm.corpus import sample_by_label
from stepwell.llm.kernels.arrays import sigmoid
from stepwell.llm.kernels.trees import Forest, fit_forest
from stepwell.llm.tasks import annotate
from stepwell.llm.text_statistics import STATISTIC_DESCRIPTIONS, compute_text_statistics

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


class Feature(NamedTuple):
    """A text statistic, optionally divided by the statistic named in ``per``.

    ``direction`` is the monotonic constraint on quality: 1 increasing, -1 decreasing, 0 none.
    """

    statistic: str
    per: str | None = None
    direction: int = 0


FEATURES = (
    Feature("n_words", direction=1),
    Feature("word_chars", "n_words"),
    Feature("n_words", "n_lines"),
    Feature("n_stops", "n_words"),
    Feature("n_digits", "word_chars"),
    Feature("n_symbols", "n_words", direction=-1),
    Feature("n_marks", "n_words", direction=-1),
    Feature("n_upper", "word_chars", direction=-1),
    Feature("n_dup_lines", "n_lines", direction=-1),
    Feature("n_repeat_words", "n_words", direction=-1),
)

_STATISTICS_SCHEMA = ", ".join(f"{name} BIGINT" for name in STATISTIC_DESCRIPTIONS)
_SCORED_SCHEMA = (
    f"{_STATISTICS_SCHEMA}, base_failed BOOLEAN, score DOUBLE, kept BOOLEAN"
)


@dataclass(frozen=True)
class QualityRules:
    """A trained tree ensemble and its input features."""

    features: Sequence[Feature]
    forest: Forest

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        features: Sequence[Feature] = FEATURES,
        docs_per_label: int = 10_000,
        trees: int = 60,
        depth: int = 4,
        rate: float = 0.2,
    ) -> QualityRules:
        """Train on ``labels``, which map each ``doc_id`` to a ``quality`` of 1 or 0.

        Each label is sampled down to at most ``docs_per_label`` full texts, then reweighted to its
        original proportion. Null labels and ids are ignored. An id with both labels is treated as 1.
        """
        binary_labels = labels.selectExpr("doc_id", "int(int(quality) <> 0) AS label")
        sample = with_statistics(sample_by_label(docs, binary_labels, docs_per_label))
        table = sample.drop("text").toArrow().sort_by("doc_id")
        columns = {name: table[name].to_numpy() for name in table.column_names}
        sample_weights = (
            columns["weight"] * len(table) / max(columns["weight"].sum(), 1)
        )
        constraints = [feature.direction for feature in features]
        matrix = _build_feature_matrix(columns, features)
        hyperparams = {"trees": trees, "depth": depth, "rate": rate}
        return cls(
            features,
            fit_forest(
                matrix, columns["label"], sample_weights, constraints, **hyperparams
            ),
        )

    def apply(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add statistics over each full text, ``base_failed``, the model ``score`` and ``kept``.

        A text fails the base rules if it has fewer than 50 words or over half of its words are in
        repeated spans. It is kept if it passes the base rules and scores at least ``min_score``. A
        model trained on no labels scores 0.5. Null text is treated as empty. All rows are
        preserved, including duplicates, and existing columns with the output names are overwritten.
        """
        return annotate(
            docs, lambda texts: self._judge(texts, min_score), _SCORED_SCHEMA
        )

    def _judge(self, texts: pa.Array, min_score: float) -> tuple[np.ndarray, ...]:
        stats = compute_text_statistics(texts)
        is_repetitive = (
            100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"]
        )
        base_failed = is_repetitive | (stats["n_words"] < MIN_WORDS)
        score = sigmoid(
            self.forest.log_odds(_build_feature_matrix(stats, self.features))
        )
        return *stats.values(), base_failed, score, ~base_failed & (score >= min_score)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a column for each entry in :data:`~stepwell.llm.text_statistics.STATISTIC_DESCRIPTIONS`.

    All statistics are 0 for null text.
    """
    return annotate(
        docs, lambda texts: compute_text_statistics(texts).values(), _STATISTICS_SCHEMA
    )


def _build_feature_matrix(
    stats: Mapping[str, np.ndarray], features: Sequence[Feature]
) -> np.ndarray:
    return np.column_stack(
        [
            stats[name] / (np.maximum(stats[denominator], 1) if denominator else 1)
            for name, denominator, _ in features
        ]
    )
