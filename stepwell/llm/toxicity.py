"""Toxicity scoring with the likelihood ratio of two interpolated Kneser-Ney bigram models.

One model is trained on toxic texts and one on ordinary texts. Each backs off from bigrams to
continuation counts, the number of distinct words that a word follows. Without further smoothing,
data sparsity would penalize the smaller class, and that noise would outweigh a few insults in a
long text. An n-gram therefore keeps its per-class counts only to the extent that they clearly
separate the classes. Otherwise they shrink toward the pooled count, which favors neither class.

Repetition is not evidence, so a bigram is counted once per text and texts are deduplicated.

All words and bigrams are stored in Spark tables, without pruning. The log-likelihood ratio of a
text is a sum of one weight per word and one per bigram seen in training. The weights of the most
frequent n-grams are broadcast and the rest are joined to their occurrences in a shuffle, so the
broadcast size affects only the execution plan, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwell.llm.corpus import count_blocks
from stepwell.llm.kernels.arrays import offsets_to_row_indices, row_sums, run_offsets
from stepwell.llm.kernels.words import hash_alphanumeric_words, sanitize_utf8
from stepwell.llm.parcels import PARCEL_SCHEMA, pack, unpack
from stepwell.llm.tasks import batch_from_columns, map_slices
from stepwell.session import default_setting
from stepwell.storage.scratch import Stage, materialize, working_tables

DISCOUNT = 0.75

ODDS_TOLERANCE = 4.0
"""Differences between the classes up to this odds ratio are attributed to their topic mix."""

MIN_EVIDENCE = 4.5
"""Log-likelihood ratio, beyond that tolerance, at which per-class and pooled counts weigh equally."""

_CLASSES = ("ordinary", "toxic")
_BIGRAM_COUNT_SCHEMA = "context BIGINT, word BIGINT, n_ordinary BIGINT, n_toxic BIGINT"
_PARTIAL_SUM_SCHEMA = "text_key BIGINT, total DOUBLE, n_words BIGINT"
_SUBTOTAL_DTYPE = np.dtype([("total", np.float64), ("n_words", np.int64)])
_POOLED_COUNT_SQL = "(n_ordinary + n_toxic)"
_CONTINUATION_COLUMNS = tuple(f"continuation_{name}" for name in _CLASSES)
_BIGRAM_EXPOSURE_TEMPLATE = "followers_{0} * continuation_{0}"
_BACKOFF_PROBABILITY_TEMPLATE = "backoff_{0} * continuation_{0}"
_TEXT_SQL = "coalesce(string(text), '')"
_COMPRESSION_SETTING = ("spark.sql.parquet.compression.codec", "zstd")
_COUNTING_SLICE_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 128 << 20
_BIGRAMS_PER_BUCKET = 1 << 18
_MAX_BROADCAST_LABELS = 2_000_000
_MOST_WORDS_BROADCAST = 1 << 17
_MOST_BIGRAMS_BROADCAST = 1 << 19
_SCORE_PER_NAT = 50.0

_START_TOKEN_HASH = 1
"""Sentinel hash used as the context of the first word of a text."""

_NUM_PASSES = 6
"""Number of shuffle passes (``wave``), split by first word. Only one needs disk space at a time."""

_WEIGHTS, _USES, _TALLIES = range(3)
"""Parcel kinds, in read order: (n-gram, weight), (n-gram, text key) and (text key, subtotal)."""


@dataclass(frozen=True)
class ToxicityModel:
    """The toxic and ordinary models, stored in scratch tables for the application's lifetime.

    Words are stored as 64-bit hashes, and each statistic has a column per class, e.g. ``n_toxic``.
    ``counts`` has one table per pass with the number ``n`` of texts where ``word`` follows ``context``.
    ``words`` has each word's ``continuation`` probability, and its ``backoff`` weight as a context.
    ``rare_weights`` has the ``wave``, ``gram`` and ``weight`` of each bigram with a rare word. The
    weights of the other bigrams are derived from the common words without a shuffle.
    """

    words: DataFrame
    counts: tuple[DataFrame, ...]
    rare_weights: DataFrame
    prior_log_odds: float

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train on the full text of each document whose ``doc_id`` is labeled ``toxic`` 1 or 0.

        No minimum frequency is applied to words or bigrams. Null labels and ids are ignored, and
        an id with both labels is treated as toxic.
        """
        spark = docs.sparkSession
        with default_setting(spark, *_COMPRESSION_SETTING), working_tables(
            spark
        ) as stage:
            deduplicated_labels = stage(
                _deduplicate_texts(
                    _join_labels(docs, stage(_deduplicate_labels(labels)))
                )
            )
            texts = stage(_join_labels(docs, deduplicated_labels))
            counts = tuple(
                materialize(_aggregate_bigram_counts(texts, wave))
                for wave in range(_NUM_PASSES)
            )
            class_counts = deduplicated_labels.selectExpr(
                "count_if(toxic = 0)", "count_if(toxic = 1)"
            ).first()
        with default_setting(spark, *_COMPRESSION_SETTING), working_tables(
            spark
        ) as stage:
            words = stage(
                _with_continuation_probabilities(
                    stage(_aggregate_word_counts(_union_all(counts)))
                )
            )
            words, rare_weights = map(
                materialize, _apply_smoothing(words, _union_all(counts), stage)
            )
        return cls(
            words,
            counts,
            rare_weights,
            math.log((class_counts[1] + 1) / (class_counts[0] + 2)),
        )

    @property
    def bigrams(self) -> DataFrame:
        """Each bigram's ``discounted`` probability, excluding the backoff * continuation term."""
        bigrams = _compute_bigram_probabilities(
            _union_all(self.counts), self.words, self.words
        )
        return bigrams.select(
            "context", "word", *_per_class_columns(discounted="discounted_{0}")
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``log_ratio``, the toxic minus the ordinary log-likelihood per word, and a ``score``.

        The score ranges from 0 to 1 and exceeds 0.5 when toxic is the more probable class, given
        the class prior. Null or empty texts are scored on the prior alone, and a model trained
        without labels classifies nothing as toxic. All rows are returned, including duplicates,
        and existing columns with those two names are replaced. ``docs`` is read several times,
        so its texts must not change between reads.
        """
        texts = docs.selectExpr(f"{_TEXT_SQL} AS text").withColumn(
            "text_key", F.xxhash64("text")
        )
        with working_tables(docs.sparkSession) as stage:
            common = docs.sparkSession.sparkContext.broadcast(self._common_weights())
            buckets = self._count_buckets(texts)
            sums = _union_all(
                stage(self._sums(texts, common, buckets, wave))
                for wave in range(_NUM_PASSES)
            )
            common.destroy()
            totals = materialize(
                sums.groupBy(F.col("text_key").alias("_text_key")).agg(
                    F.expr("sum(total) AS _total"),
                    F.expr("greatest(max(n_words), 1) AS _length"),
                )
            )
        log_odds = (
            _SCORE_PER_NAT
            * (totals["_total"] + self.prior_log_odds)
            / totals["_length"]
        )
        # Precompute the join key so that the text is shuffled only if the caller selects it.
        rows = docs.drop("log_ratio", "score").select(
            F.struct("*").alias("row"), F.expr(f"xxhash64({_TEXT_SQL}) AS _text_key")
        )
        return rows.join(totals, "_text_key", "left").select(
            "row.*",
            (totals["_total"] / totals["_length"]).alias("log_ratio"),
            (0.5 + 0.5 * F.tanh(0.5 * log_odds)).alias("score"),
        )

    def _common_weights(self) -> pd.Series:
        """Return the weights of the common words and their most frequent bigrams, by n-gram key."""
        counts = _union_all(self.counts)
        words = _filter_common_words(self.words)
        frequent_counts = counts.where(
            _is_most_frequent(counts, _POOLED_COUNT_SQL, _MOST_BIGRAMS_BROADCAST)
        )
        with working_tables(counts.sparkSession) as stage:
            bigrams = _compute_bigram_probabilities(
                stage(frequent_counts), words, words
            )
            table = _compute_gram_weights(
                words, _with_bigram_weights(bigrams)
            ).toArrow()
        return _sum_weights_by_gram(
            table["gram"].to_numpy(), table["weight"].to_numpy()
        )

    def _count_buckets(self, texts: DataFrame) -> int:
        """Return a bucket count that bounds the weights held and the occurrences read per task."""
        return max(
            math.ceil(
                _union_all(self.counts).count() / _NUM_PASSES / _BIGRAMS_PER_BUCKET
            ),
            count_blocks(texts, _TEXT_BYTES_PER_BUCKET),
            texts.sparkSession.sparkContext.defaultParallelism,
        )

    def _sums(
        self, texts: DataFrame, common: Broadcast, buckets: int, wave: int
    ) -> DataFrame:
        """Compute each distinct text's word count and total n-gram weight for one pass."""
        contexts = self.words.where(f"pmod(word, {_NUM_PASSES}) = {wave}")
        bigrams = _compute_bigram_probabilities(
            self.counts[wave],
            _filter_common_words(contexts),
            _filter_common_words(self.words),
        )
        rare_weights = _compute_gram_weights(
            contexts.where("NOT is_common"), self.rare_weights.where(f"wave = {wave}")
        )
        weights = rare_weights.coalesce(buckets).union(
            _with_bigram_weights(bigrams).select(*rare_weights.columns)
        )
        return (
            map_slices(
                texts,
                partial(_pack_scoring_terms, common, buckets, wave),
                PARCEL_SCHEMA,
            )
            .union(weights.mapInArrow(partial(_pack_weights, buckets), PARCEL_SCHEMA))
            .repartitionById(buckets, "bucket")
            .sortWithinPartitions("kind")
            .mapInArrow(_compute_partial_sums, _PARTIAL_SUM_SCHEMA)
            .groupBy("text_key")
            .agg(
                # Divide out duplicate texts: each emits the same terms and exactly one subtotal.
                F.expr("sum(total) / count(n_words) AS total"),
                F.expr("max(n_words) AS n_words"),
            )
        )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    return valid_labels.groupBy("doc_id").agg(
        F.expr("max(int(int(toxic) <> 0)) AS toxic")
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Return the lowest ``doc_id`` and the label of each distinct text in each class."""
    grouped = texts.groupBy(F.xxhash64(F.make_valid_utf8("text")), "toxic")
    return (
        grouped.agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "toxic")
        .distinct()
    )


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    if labels.count() <= _MAX_BROADCAST_LABELS:
        labels = F.broadcast(labels)
    return docs.selectExpr("doc_id", "string(text) AS text").join(labels, "doc_id")


def _aggregate_bigram_counts(texts: DataFrame, wave: int) -> DataFrame:
    return (
        map_slices(
            texts,
            partial(_count_batch_bigrams, wave),
            _BIGRAM_COUNT_SCHEMA,
            _COUNTING_SLICE_BYTES,
        )
        .groupBy("context", "word")
        .agg(*_per_class_columns(n="sum(n_{0})"))
        .sortWithinPartitions("context")
    )


def _count_batch_bigrams(wave: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Count the ordinary and toxic texts that contain each bigram of one pass."""
    contexts, words, offsets = _hash_words(rows["text"])
    order = _find_pass_positions(contexts, wave)
    order = order[np.argsort(contexts[order] << 1 ^ words[order], kind="stable")]
    contexts = contexts[order]
    words = words[order]
    row_indices = offsets_to_row_indices(offsets)[order]
    unique_indices = run_offsets(contexts, words, row_indices)[:-1]
    runs = run_offsets(contexts[unique_indices], words[unique_indices])
    n_toxic = row_sums(rows["toxic"].to_numpy()[row_indices[unique_indices]], runs)
    starts = unique_indices[runs[:-1]]
    return batch_from_columns(
        _BIGRAM_COUNT_SCHEMA,
        contexts[starts],
        words[starts],
        np.diff(runs) - n_toxic,
        n_toxic,
    )


def _pack_scoring_terms(
    common: Broadcast, buckets: int, wave: int, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Pack one pass's occurrences of n-grams not in ``common``, plus one subtotal per text.

    A subtotal holds the total weight of the pass's common n-grams and the text's word count.
    """
    contexts, words, offsets = _hash_words(rows["text"])
    grams, row_indices = _extract_grams(contexts, words, offsets, wave)
    found, weights = _lookup_weights(grams, common.value)
    subtotals = np.empty(len(rows), _SUBTOTAL_DTYPE)
    subtotals["total"] = np.bincount(row_indices[found], weights, len(rows))
    subtotals["n_words"] = np.diff(offsets)
    keys = rows["text_key"].to_numpy()
    occurrences = pack(_USES, buckets, grams[~found], keys[row_indices[~found]])
    return pa.concat_batches([occurrences, pack(_TALLIES, buckets, keys, subtotals)])


def _pack_weights(
    buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        yield pack(
            _WEIGHTS, buckets, rows["gram"].to_numpy(), rows["weight"].to_numpy()
        )


def _compute_partial_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one bucket's contribution to each text's total.

    Only the weights are held in memory. Occurrences are streamed, so hot n-grams need no extra memory.
    """
    weight_chunks, weights_by_gram = [], None
    for batch in batches:
        if weights_by_gram is None:
            weight_chunks.append(unpack(_WEIGHTS, batch, np.float64))
            if (batch["kind"].to_numpy() == _WEIGHTS).all():
                continue
            weights_by_gram = _sum_weights_by_gram(
                *map(np.concatenate, zip(*weight_chunks))
            )
        grams, keys = unpack(_USES, batch, np.int64)
        found, weights = _lookup_weights(grams, weights_by_gram)
        keys = keys[found]
        runs = run_offsets(keys)
        totals = row_sums(weights, runs, np.float64)
        yield batch_from_columns(
            _PARTIAL_SUM_SCHEMA,
            keys[runs[:-1]],
            totals,
            pa.nulls(len(totals), pa.int64()),
        )
        keys, subtotals = unpack(_TALLIES, batch, _SUBTOTAL_DTYPE)
        yield batch_from_columns(
            _PARTIAL_SUM_SCHEMA, keys, subtotals["total"], subtotals["n_words"]
        )


def _sum_weights_by_gram(grams: np.ndarray, weights: np.ndarray) -> pd.Series:
    """Return the total weight of each distinct n-gram."""
    order = np.argsort(grams)
    runs = run_offsets(grams[order])
    return pd.Series(
        row_sums(weights[order], runs, np.float64), grams[order[runs[:-1]]]
    )


def _lookup_weights(
    grams: np.ndarray, weights_by_gram: pd.Series
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the n-grams found in ``weights_by_gram``, and their weights."""
    indices = weights_by_gram.index.get_indexer(grams)
    found = indices >= 0
    return found, weights_by_gram.to_numpy()[indices[found]]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context (preceding word) hashes, the word hashes and the text offsets."""
    hashes, offsets = hash_alphanumeric_words(pc.utf8_lower(sanitize_utf8(texts)))
    hashes = hashes.view(np.int64)
    contexts = np.roll(hashes, 1)
    contexts[offsets[:-1][np.diff(offsets) > 0]] = _START_TOKEN_HASH
    return contexts, hashes, offsets


def _find_pass_positions(words: np.ndarray, wave: int) -> np.ndarray:
    """Return the indices of one pass's words. Floor division is faster than modulo in NumPy."""
    return np.flatnonzero(words - words // _NUM_PASSES * _NUM_PASSES == wave)


def _extract_grams(
    contexts: np.ndarray, words: np.ndarray, offsets: np.ndarray, wave: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and row indices of one pass's contexts, last words and bigrams.

    The keys match those of :func:`_compute_gram_weights`.
    """
    context_indices = _find_pass_positions(contexts, wave)
    last_indices = offsets[1:][np.diff(offsets) > 0] - 1
    last_indices = last_indices[_find_pass_positions(words[last_indices], wave)]
    grams = np.concatenate(
        (
            contexts[context_indices],
            ~words[last_indices],
            contexts[context_indices] << 1 ^ words[context_indices],
        )
    )
    return (
        grams,
        offsets_to_row_indices(offsets)[
            np.concatenate((context_indices, last_indices, context_indices))
        ],
    )


def _compute_gram_weights(words: DataFrame, weighted_bigrams: DataFrame) -> DataFrame:
    """Compute each ``gram``'s ``weight``, its contribution to a text's log-likelihood ratio.

    A word contributes its continuation probability and, unless it ends the text, its backoff
    weight. That fully covers unseen bigrams; a seen bigram also contributes the ratio of its
    probability to that backoff estimate.
    """
    context_weights = _with_log_ratio_weight(
        words, "word", _BACKOFF_PROBABILITY_TEMPLATE
    )
    last_word_weights = _with_log_ratio_weight(words, "~word", "continuation_{0}")
    return _union_all(
        df.select("gram", "weight")
        for df in (context_weights, last_word_weights, weighted_bigrams)
    )


def _with_bigram_weights(bigrams: DataFrame) -> DataFrame:
    lift_template = f"1 + discounted_{{0}} / ({_BACKOFF_PROBABILITY_TEMPLATE})"
    return _with_log_ratio_weight(
        bigrams, "shiftleft(context, 1) ^ word", lift_template
    )


def _with_log_ratio_weight(
    rows: DataFrame, gram_sql: str, factor_template: str
) -> DataFrame:
    ordinary, toxic = map(factor_template.format, _CLASSES)
    return rows.selectExpr(
        "*", f"{gram_sql} AS gram", f"ln(({toxic}) / ({ordinary})) AS weight"
    )


def _aggregate_word_counts(counts: DataFrame) -> DataFrame:
    """Count each word's distinct contexts (``n``) and occurrences as a context (``followers``)."""
    word_counts = counts.groupBy("word").agg(
        *_per_class_columns(n="count_if(n_{0} > 0)"),
        F.expr(f"sum({_POOLED_COUNT_SQL}) AS uses"),
    )
    context_counts = counts.groupBy(F.col("context").alias("word")).agg(
        *_per_class_columns(followers="sum(n_{0})")
    )
    frequency = F.expr("greatest(uses, followers_ordinary + followers_toxic)")
    return (
        word_counts.join(context_counts, "word", "full")
        .fillna(0)
        .withColumn("uses", frequency)
    )


def _with_continuation_probabilities(words: DataFrame) -> DataFrame:
    """Add per-class continuation probabilities, backing off to a uniform distribution.

    Each word's ``followers`` also gets a pseudocount of one, split in proportion to class size.
    """
    totals = words.select(
        *_per_class_columns(
            n="coalesce(sum(n_{0}), 0)", size="coalesce(sum(followers_{0}), 0) + 1"
        ),
        F.expr(f"count_if({_POOLED_COUNT_SQL} > 0) AS known"),
    ).first()
    with_totals = words.withColumns(
        {f"all_{name}": F.lit(n) for name, n in totals.asDict().items()}
    )
    discounted = _with_class_shares(with_totals, "all_n_{0} + 1").select(
        "*",
        *_per_class_columns(
            seen=f"share_{{0}} * greatest({_POOLED_COUNT_SQL} - {DISCOUNT}D, 0)"
        ),
    )
    masses = discounted.select(
        *_per_class_columns(mass="greatest(sum(seen_{0}), 1e-300D)")
    ).first()
    backoff_mass = (DISCOUNT * totals.known + 1) / (
        totals.n_ordinary + totals.n_toxic + 1
    )
    # The two extra outcomes are an out-of-vocabulary word and the start token.
    uniform = backoff_mass / (totals.known + 2)
    return discounted.withColumns(
        {name: F.lit(mass) for name, mass in masses.asDict().items()}
    ).select(
        "word",
        _is_most_frequent(words, "uses", _MOST_WORDS_BROADCAST).alias("is_common"),
        *_per_class_columns(
            continuation=f"seen_{{0}} * {1 - backoff_mass}D / mass_{{0}} + {uniform}D",
            followers="followers_{0} + all_size_{0} / (all_size_{0} + all_size_{1})",
        ),
    )


def _apply_smoothing(
    words: DataFrame, counts: DataFrame, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the words with backoff statistics, and the weights of bigrams with a rare word.

    Joining rare words to their bigrams requires a shuffle, so all dependent work is done here, once.
    """
    common = _filter_common_words(words)
    rare_word_bigrams = stage(
        _join_continuation(_filter_rare_word_bigrams(counts, common), words)
    )
    common_context_bigrams = rare_word_bigrams.where("common_context").drop(
        "common_context"
    )
    rare_context_stats = stage(
        _compute_rare_context_stats(
            rare_word_bigrams.where("common_context IS NULL"), words
        )
    )

    bigrams = _join_continuation(counts, common).unionByName(common_context_bigrams)
    common = _filter_common_words(
        stage(_with_backoff(common, _join_context_stats(bigrams, common)))
    )
    common_context_bigrams = _with_bigram_weights(
        _with_discounted_probabilities(
            _join_context_stats(common_context_bigrams, common)
        )
    )

    weights = _union_all(
        df.selectExpr(f"pmod(context, {_NUM_PASSES}) AS wave", "gram", "weight")
        for df in (common_context_bigrams, rare_context_stats.where("gram IS NOT NULL"))
    )
    rare_words = rare_context_stats.where("is_first").withColumnRenamed(
        "context", "word"
    )
    return common.unionByName(rare_words.select(*common.columns)), weights


def _filter_common_words(words: DataFrame) -> DataFrame:
    """Return the common words. The literal flag lets Spark optimize away the shuffle join."""
    return words.where("is_common").withColumn("is_common", F.lit(True))


def _filter_rare_word_bigrams(counts: DataFrame, common: DataFrame) -> DataFrame:
    """Return bigrams with a word not in ``common``, with ``common_context`` true or null."""
    flags = F.broadcast(common.select("word", "is_common"))
    return (
        counts.join(flags.toDF("context", "common_context"), "context", "left")
        .join(flags.toDF("word", "common_word"), "word", "left")
        .where("common_context IS NULL OR common_word IS NULL")
        .select(*counts.columns, "common_context")
    )


def _compute_rare_context_stats(bigrams: DataFrame, words: DataFrame) -> DataFrame:
    """Compute each rare word's statistics, with the ``gram`` and ``weight`` of bigrams it starts.

    ``is_first`` marks one row per word. A rare word starts few bigrams, so a window can sum them
    while reusing the join's partitioning.
    """
    contexts = words.where("NOT is_common").select(
        F.col("word").alias("context"),
        "is_common",
        *_per_class_columns(
            followers="followers_{0}", own_continuation="continuation_{0}"
        ),
    )
    over_clause = "OVER (PARTITION BY context)"
    summed = (
        _with_class_shares(
            bigrams.join(contexts, "context", "right"), _BIGRAM_EXPOSURE_TEMPLATE
        )
        .select(
            "*",
            *_context_sum_columns(over_clause),
            F.expr(f"word <=> min(word) {over_clause} AS is_first"),
        )
        .select("*", *_backoff_columns())
    )
    stat_columns = _per_class_columns(
        continuation="own_continuation_{0}",
        followers="followers_{0}",
        total="total_{0}",
        backoff="backoff_{0}",
    )
    weighted = _with_bigram_weights(_with_discounted_probabilities(summed))
    return weighted.select(
        "context", "is_common", *stat_columns, "is_first", "gram", "weight"
    )


def _with_backoff(words: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Add each word's backoff statistics, from the class shares of the bigrams that it starts."""
    sums = bigrams.groupBy(F.col("context").alias("word")).agg(*_context_sum_columns())
    return words.join(sums, "word", "left").select(*words.columns, *_backoff_columns())


def _context_sum_columns(over_clause: str = "") -> list[Column]:
    return _per_class_columns(
        counted=f"sum(share_{{0}} * {_POOLED_COUNT_SQL}) {over_clause}",
        kinds=f"sum(share_{{0}}) {over_clause}",
    )


def _backoff_columns() -> list[Column]:
    """Build a context's ``total`` count and ``backoff`` weight columns from its context sums."""
    pseudocount = "followers_{0} / (followers_{0} + followers_{1})"
    total = f"coalesce(counted_{{0}}, 0) + {pseudocount}"
    backoff_mass = f"{DISCOUNT}D * coalesce(kinds_{{0}}, 0) + {pseudocount}"
    return _per_class_columns(total=total, backoff=f"({backoff_mass}) / ({total})")


def _compute_bigram_probabilities(
    counts: DataFrame, contexts: DataFrame, words: DataFrame
) -> DataFrame:
    """Add each class's ``discounted`` bigram probabilities."""
    return _with_discounted_probabilities(_enrich_bigrams(counts, contexts, words))


def _with_discounted_probabilities(bigrams: DataFrame) -> DataFrame:
    discounted = f"share_{{0}} * ({_POOLED_COUNT_SQL} - {DISCOUNT}D) / total_{{0}}"
    return bigrams.select("*", *_per_class_columns(discounted=discounted))


def _enrich_bigrams(
    counts: DataFrame, contexts: DataFrame, words: DataFrame
) -> DataFrame:
    """Add context statistics, continuation probabilities and class shares to each bigram."""
    return _join_context_stats(_join_continuation(counts, words), contexts)


def _join_continuation(counts: DataFrame, words: DataFrame) -> DataFrame:
    return _skew_join_words(
        counts, words.select("word", "is_common", *_CONTINUATION_COLUMNS), "word"
    )


def _join_context_stats(bigrams: DataFrame, contexts: DataFrame) -> DataFrame:
    contexts = contexts.drop(*_CONTINUATION_COLUMNS).withColumnRenamed(
        "word", "context"
    )
    return _with_class_shares(
        _skew_join_words(bigrams, contexts, "context"), _BIGRAM_EXPOSURE_TEMPLATE
    )


def _skew_join_words(rows: DataFrame, words: DataFrame, join_key: str) -> DataFrame:
    """Inner join with ``words``, broadcasting the common words to avoid shuffling hot keys."""
    common = F.broadcast(words.where("is_common").drop("is_common"))
    rare = words.where("NOT is_common").drop("is_common")
    # Referencing every column lets both joins reuse one broadcast; an anti join would build its own.
    is_unmatched = F.coalesce(*common.drop(join_key).columns).isNull()
    unmatched = (
        rows.join(common, join_key, "left").where(is_unmatched).select(*rows.columns)
    )
    return rows.join(common, join_key).unionByName(
        unmatched.join(rare.hint("shuffle_hash"), join_key)
    )


def _with_class_shares(counts: DataFrame, exposure: str) -> DataFrame:
    """Add each class's ``share`` of the pooled count.

    The share is the observed proportion, shrunk toward the ``exposure`` proportion when the
    evidence for a difference is weak.
    """
    lower_bound = (
        f"exposure_{{0}} / (exposure_{{0}} + exposure_{{1}} * {ODDS_TOLERANCE}D)"
    )
    upper_bound = (
        f"exposure_{{0}} / (exposure_{{0}} + exposure_{{1}} / {ODDS_TOLERANCE}D)"
    )
    clamped = f"least(greatest(observed_{{0}}, {lower_bound}), {upper_bound})"
    evidence = f"if(n_{{0}} > 0, n_{{0}} * ln(observed_{{0}} / {clamped}), 0)"
    observed_weight = (
        f"1 / (1 + exp({MIN_EVIDENCE}D - evidence_ordinary - evidence_toxic))"
    )
    share = "trust * observed_{0} + (1 - trust) * exposure_{0} / (exposure_{0} + exposure_{1})"
    observed = f"n_{{0}} / greatest({_POOLED_COUNT_SQL}, 1)"
    return (
        counts.select("*", *_per_class_columns(exposure=exposure, observed=observed))
        .select("*", *_per_class_columns(evidence=evidence))
        .withColumn("trust", F.expr(observed_weight))
        .select(*counts.columns, *_per_class_columns(share=share))
    )


def _is_most_frequent(rows: DataFrame, count_sql: str, max_rows: int) -> Column:
    """Test ``count_sql`` against the lowest threshold that at most ``max_rows`` rows exceed."""
    cumulative_rows = 0
    # Safe to collect: counts that sum to n have O(sqrt(n)) distinct values.
    for threshold, n_rows in sorted(
        rows.groupBy(F.expr(count_sql)).count().collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > max_rows:
            return F.expr(count_sql) > threshold
    return F.lit(True)


def _per_class_columns(**templates: str) -> list[Column]:
    """Build a column per class and SQL template, where {0} is that class and {1} the other."""
    return [
        F.expr(f"{template.format(class_name, other_class)} AS {name}_{class_name}")
        for name, template in templates.items()
        for class_name, other_class in permutations(_CLASSES)
    ]


def _union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)
