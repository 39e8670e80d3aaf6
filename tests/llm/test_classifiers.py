"""Tests for the trained classifiers: accuracy on held-out documents and model invariants."""

import re
from random import Random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from stepwell.llm import (
    LanguageIdentifier,
    QualityGrader,
    QualityRules,
    ToxicityModel,
    jobs,
)
from stepwell.llm.corpus import HOLDOUT_CONDITION, sample_by_label
from stepwell.llm.kernels.linear import NUM_FEATURES
from stepwell.llm.kernels.trees import fit_forest
from stepwell.llm.kernels.words import (
    LOWER_CASE_ALPHANUMERIC,
    Words,
    hash_alphanumeric_words,
)
from stepwell.llm.quality_grades import cumulative_link_loss, extract_text_features
from stepwell.llm.text_statistics import compute_text_statistics
from stepwell.llm.toxicity import (
    _START_TOKEN_HASH,
    _skew_join_words,
    _pack_scoring_terms,
    _hash_words,
)
from stepwell.session import default_setting
from stepwell.storage.scratch import materialize
from tests.llm import naive
from tests.llm.support import (
    SYLLABLES,
    collect_by_id,
    create_corpus_df,
    generate_overlapping_texts,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, make_df

LABELLED_DOCS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, grade INT, quality INT, toxic INT"
)


@pytest.fixture(scope="module")
def labelled(spark):
    """Synthetic documents with nulls and duplicates; "grr" marks toxicity, "###" low quality."""
    rng, rows = Random(5), []
    for doc_id in range(240):
        lang, grade = rng.choice(list(SYLLABLES)), rng.choice([1, 3, 5, 5, 5, 5])
        suffix = {1: " ###" * 30, 3: "", 5: ""}[grade]
        text = (" grr " if grade == 3 else " ").join(
            generate_prose(rng, 20, lang) for _ in range(4)
        )
        rows.append(
            (doc_id, text + suffix, lang, grade, int(grade > 1), int(grade == 3))
        )
    rows += [
        rows[0],
        (None, *rows[1][1:]),
        (300, None, "en", 5, 1, 0),
        (301, "", *[None] * 4),
    ]
    return with_conflicting_columns(make_df(spark, LABELLED_DOCS_SCHEMA, rows))


MODELS = {
    "language": (LanguageIdentifier.fit, LanguageIdentifier.identify),
    "grades": (
        lambda df: QualityGrader.fit(df, df),
        lambda model, df: model.grade(df, 3),
    ),
    "toxicity": (lambda df: ToxicityModel.fit(df, df), ToxicityModel.score),
    "rules": (lambda df: QualityRules.fit(df, df), QualityRules.apply),
}


@pytest.fixture(scope="module")
def fitted(labelled):
    return {name: fit(labelled) for name, (fit, _) in MODELS.items()}


@pytest.fixture(scope="module")
def large_tables(tables_root):
    return str(tables_root / "sf0.1")


def held_out(result_df, data_dir, table):
    predictions = collect_by_id(result_df)
    pairs = [
        (truth, predictions[truth["doc_id"]])
        for truth in read_stored_rows(data_dir, table)
    ]
    return [(truth, row) for truth, row in pairs if row["held_out"]]


def test_language_accuracy_on_held_out_documents(spark, large_tables):
    pairs = held_out(jobs.languages(spark, large_tables), large_tables, "documents")
    assert mean(truth["lang"] == row["lang_pred"] for truth, row in pairs) > 0.99
    assert all(0 <= row["score"] <= 1 for _, row in pairs)


def test_quality_grade_accuracy_on_held_out_documents(spark, large_tables):
    pairs = held_out(jobs.quality_grades(spark, large_tables), large_tables, "labels")
    low_quality_grade, toxic_grade, clean_grade = (
        mean(
            row["expected_grade"]
            for t, row in pairs
            if (t["quality"], t["toxic"]) == labels
        )
        for labels in ((0, 0), (1, 1), (1, 0))
    )
    assert low_quality_grade + 0.3 < toxic_grade < clean_grade - 0.3
    assert mean(truth["quality"] == row["kept"] for truth, row in pairs) > 0.98


def test_toxicity_recall_and_precision_on_held_out_documents(spark, large_tables):
    pairs = held_out(jobs.toxicity_scores(spark, large_tables), large_tables, "labels")
    assert mean(row["predicted"] for truth, row in pairs if truth["toxic"]) > 0.9
    assert mean(truth["toxic"] for truth, row in pairs if row["predicted"]) > 0.9


def test_quality_rule_accuracy_on_held_out_documents(spark, large_tables):
    verdicts_df = jobs.quality_verdicts(spark, large_tables)
    pairs = held_out(
        verdicts_df.selectExpr("*", f"{HOLDOUT_CONDITION} AS held_out"),
        large_tables,
        "labels",
    )
    assert not any(row["kept"] for _, row in pairs if row["base_failed"])
    assert (
        mean(t["quality"] == row["kept"] for t, row in pairs if not row["base_failed"])
        > 0.99
    )


@pytest.mark.parametrize("name", MODELS)
def test_models_preserve_rows_and_extra_columns(labelled, fitted, name):
    fit, apply = MODELS[name]
    result_df = apply(fitted[name], labelled)
    passthrough_df = labelled.drop("score", "n_words")

    assert len(set(result_df.columns)) == len(result_df.columns)
    assert to_multiset(result_df.to(passthrough_df.schema)) == to_multiset(
        passthrough_df
    )
    assert result_df.where(f"{result_df.columns[-1]} IS NULL").isEmpty()
    assert apply(fitted[name], labelled.limit(0)).isEmpty()
    assert len(apply(fit(labelled.limit(0)), labelled).collect()) == labelled.count()


def test_language_model_splits_by_family_and_marks_letterless_text_undetermined(fitted):
    model = fitted["language"]
    family_split = (("de", "en"), ("es", "fr"))
    assert set(model.duels) == {family_split, (("de",), ("en",)), (("es",), ("fr",))}
    french_then_german = f"{generate_prose(Random(1), 2000, 'fr')} {generate_prose(Random(2), 200_000, 'de')}"
    languages, scores = model.predict(
        pa.array(["", "12 ?! €", "ÉMENTAUX", french_then_german])
    )
    assert list(languages) == ["und", "und", "fr", "de"]
    assert scores[0] == scores[1] == 0 and 0.5 < scores[2] < scores[3]


def test_grades_match_label_scale_and_tail_probabilities_are_monotonic(fitted):
    model = fitted["grades"]
    text = generate_prose(Random(3), 80)
    texts = pa.array([text + " ###" * 30, text + " grr a grr b grr", text])
    tail_probs = np.array([model.predict(texts, grade)[1] for grade in (1, 2, 3, 5, 6)])

    assert np.round(model.predict(texts, 1)[0] / 2 - 0.5).tolist() == [0, 1, 2]
    assert (
        (np.diff(tail_probs, axis=0) <= 0).all()
        and (tail_probs[0] == 1).all()
        and (tail_probs[-1] == 0).all()
    )


def test_ordinal_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = extract_text_features(pa.array(["a b", "b c c", "", "A! d", "e"]))
    loss_args = (features, np.array([0, 1, 2, 3, 1]), np.full(5, 0.2), 1e-6)
    params, direction = rng.normal(size=(2, NUM_FEATURES + 3))
    loss_plus, loss_minus = (
        cumulative_link_loss(params + eps * direction, *loss_args)[0]
        for eps in (1e-6, -1e-6)
    )
    _, gradient = cumulative_link_loss(params, *loss_args)
    assert (loss_plus - loss_minus) / 2e-6 == pytest.approx(gradient @ direction)


def set_broadcast_limits(monkeypatch, max_words, max_bigrams):
    monkeypatch.setattr("stepwell.llm.toxicity._MOST_WORDS_BROADCAST", max_words)
    monkeypatch.setattr("stepwell.llm.toxicity._MOST_BIGRAMS_BROADCAST", max_bigrams)


def get_model_probabilities(model):
    """Return the word-to-index mapping and the probabilities indexed by class, context and word.

    Unknown contexts and words use the last index.
    """
    words = model.words.toPandas()
    bigrams = model.bigrams.toPandas()
    word_to_index = {word: index for index, word in enumerate(words["word"])}
    probs = []
    for class_name in ("ordinary", "toxic"):
        continuation = words[f"continuation_{class_name}"]
        unknown_prob = continuation[word_to_index[_START_TOKEN_HASH]]
        class_probs = np.outer(
            [*words[f"backoff_{class_name}"], 1], [*continuation, unknown_prob]
        )
        bigram_indices = bigrams["context"].map(word_to_index), bigrams["word"].map(
            word_to_index
        )
        class_probs[bigram_indices] += bigrams[f"discounted_{class_name}"]
        probs.append(class_probs)
    return word_to_index, np.stack(probs)


@pytest.mark.parametrize("bounds", [None, (60, 40)])
def test_bigram_models_are_normalized_and_detect_toxic_word(
    spark, labelled, fitted, bounds, monkeypatch
):
    model = fitted["toxicity"]
    word_to_index, baseline_probs = get_model_probabilities(model)
    if bounds:
        set_broadcast_limits(monkeypatch, *bounds)
        model = ToxicityModel.fit(labelled, labelled)
        assert 0 < model.words.where("is_common").count() <= 60 < len(word_to_index)
        assert 0 < len(model._common_weights()) <= 2 * 60 + 40
    _, model_probs = get_model_probabilities(model)
    assert model_probs.min() > 0 and model_probs.sum(axis=2) == pytest.approx(1)

    text = generate_prose(Random(9), 25, "es")
    texts = ["", text, "never seen words", f"{text} GRR! {text} grr", text]
    scored_rows = (
        model.score(create_corpus_df(spark, dict(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in scored_rows] == [
        False,
        False,
        False,
        True,
        False,
    ]
    for row in scored_rows:
        *bigram_hashes, _ = _hash_words(pa.array([row.text]))
        ordinary, toxic = baseline_probs[
            :,
            *(
                [word_to_index.get(word, -1) for word in hashes]
                for hashes in bigram_hashes
            ),
        ]
        assert row.log_ratio == pytest.approx(
            np.log(toxic / ordinary).sum() / max(len(toxic), 1)
        )


def test_detects_rare_toxic_word_among_many_more_frequent_ngrams(spark):
    # Synthetic data: 540,000 ordinary words in nine texts each, and the toxic "grr" in only eight.
    ordinary_df = spark.range(540 * 9).selectExpr(
        "id AS doc_id",
        "concat_ws(' w', id % 9, array_join(sequence(id DIV 9, 539999, 540), ' w')) AS text",
        "0 AS toxic",
    )
    toxic_df = spark.range(8).selectExpr(
        "-1 - id AS doc_id", "id || ' grr' AS text", "1 AS toxic"
    )
    model = ToxicityModel.fit(*[ordinary_df.union(toxic_df)] * 2)

    scored_by_id = collect_by_id(
        model.score(
            create_corpus_df(spark, {1: "new grr", 2: "new unseen", 3: "w5 w545"})
        )
    )
    assert [scored_by_id[doc_id]["score"] >= 0.5 for doc_id in (1, 2, 3)] == [
        True,
        False,
        False,
    ]
    assert model.words.count() == 540_000 + 9 + len(["grr", _START_TOKEN_HASH])
    assert (
        sum(counts_df.count() for counts_df in model.counts)
        == 540 * 999 + 540 * 9 + 9 + 8
    )


def test_rare_ngrams_are_packed_into_bounded_number_of_shuffle_rows(spark, fitted):
    weights_broadcast = spark.sparkContext.broadcast(
        fitted["toxicity"]._common_weights()
    )
    batch = pa.record_batch(
        {"text": [" ".join(map(str, range(30_000)))], "text_key": [7]}
    )
    assert len(_pack_scoring_terms(weights_broadcast, 4, 0, batch)) == 4 + 1


def test_skew_join_reuses_common_word_broadcast_in_both_branches(fitted):
    model = fitted["toxicity"]
    words_df = model.words.selectExpr(
        "word", "word % 2 = 0 AS is_common", "backoff_toxic"
    )
    joined_df = _skew_join_words(model.counts[0], words_df, "word")
    assert "ReusedExchange" in get_executed_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(
        model.counts[0].join(words_df.drop("is_common"), "word")
    )


def test_bigram_scoring_does_not_shuffle_words_or_counts(spark, labelled, fitted):
    model = fitted["toxicity"]
    weights_broadcast = spark.sparkContext.broadcast(model._common_weights())
    texts_df = labelled.where("text IS NOT NULL").selectExpr(
        "text", "xxhash64(text) AS text_key"
    )
    plan = (
        model._sums(texts_df, weights_broadcast, 4, 0)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == {"text_key"}


@pytest.mark.parametrize("common_words", [0, 60])
def test_scores_and_word_statistics_are_independent_of_broadcast_limit(
    labelled, fitted, common_words, monkeypatch
):
    def collect_model_outputs(model):
        scored_df = model.score(labelled).orderBy("doc_id").select("log_ratio", "score")
        words_df = model.words.orderBy("word").drop("word", "is_common")
        return np.concatenate(
            [df.toPandas().to_numpy().ravel() for df in (scored_df, words_df)]
        )

    # The input includes a duplicate ID, a null ID, a null text and an empty text.
    broadcast_outputs = collect_model_outputs(fitted["toxicity"])
    set_broadcast_limits(monkeypatch, common_words, 1000)
    assert collect_model_outputs(
        ToxicityModel.fit(labelled, labelled)
    ) == pytest.approx(broadcast_outputs, rel=1e-9)


def test_scores_are_independent_of_join_strategy_and_batch_size(
    spark, labelled, fitted, monkeypatch
):
    # Synthetic data: the training texts plus many copies of a text that repeats the toxic word.
    duplicates_df = create_corpus_df(
        spark, dict.fromkeys(range(1000, 1050), "grr " * 500)
    )
    docs_df = labelled.select("doc_id", "text").union(duplicates_df)

    def collect_log_ratios():
        return [
            row.log_ratio
            for row in fitted["toxicity"].score(docs_df).orderBy("doc_id").collect()
        ]

    broadcast_ratios = collect_log_ratios()
    set_broadcast_limits(monkeypatch, 0, 0)
    with default_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        assert collect_log_ratios() == pytest.approx(broadcast_ratios, abs=1e-12)


def test_text_column_is_not_shuffled_when_only_scores_are_selected(
    spark, labelled, fitted
):
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_executed_plan(
            fitted["toxicity"].score(materialize(labelled)).select("doc_id", "score")
        )
    exchanges = re.findall(r"Exchange hashpartitioning.*\n.*", plan)
    assert exchanges and not any(
        re.search(r"Exchange.*\btext#|[\[ ]text#", s) for s in exchanges
    )


def test_invalid_utf8_hashes_match_spark_make_valid_utf8(spark):
    # Synthetic texts with deliberately invalid UTF-8.
    rng = Random(2)
    alphabet = b"aA \x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
    rows = [(bytes(rng.choices(alphabet, k=rng.randint(0, 8))),) for _ in range(5000)]
    texts_df = spark.createDataFrame([*rows, (None,)], "content BINARY").selectExpr(
        "string(content) AS broken", "make_valid_utf8(string(content)) AS repaired"
    )
    invalid_hashes, repaired_hashes = (
        _hash_words(column.combine_chunks()) for column in texts_df.toArrow()
    )
    assert all(map(np.array_equal, invalid_hashes, repaired_hashes))


def test_in_place_word_hashes_match_tokenized_word_hashes():
    vocabulary = ("a", "B-c", "é語", "12345678", "123456789", "long" * 10)
    for texts in (
        [],
        [None],
        ["ab", "cd", "", "?"],
        generate_overlapping_texts(4, vocabulary=vocabulary).values(),
    ):
        column = pa.array(list(texts), pa.string())
        words = Words.of(column, LOWER_CASE_ALPHANUMERIC)
        hashes, offsets = hash_alphanumeric_words(column)
        assert np.array_equal(hashes, words.hashes()) and np.array_equal(
            offsets, words.offsets
        )


def test_text_statistics_match_naive_implementation():
    vocabulary = ("a", "b\n", "#é", "語<>", "\n \n")
    texts = [
        text or ""
        for text in generate_overlapping_texts(3, vocabulary=vocabulary).values()
    ]
    actual = list(compute_text_statistics(pa.array(texts)).values())[:5]
    assert list(zip(*actual)) == list(map(naive.base_statistics, texts))


def test_forest_enforces_monotonic_constraints_on_non_monotonic_labels():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 3))
    logits = 3 * (features[:, 0] - features[:, 1]) + np.sin(14 * features).sum(axis=1)
    labels = (logits > rng.logistic(size=3000) / 4).astype(float)
    forest = fit_forest(
        features, labels, np.ones(3000), (1, -1, 0), trees=40, depth=4, rate=0.3
    )

    def compute_log_odds_deltas(feature_index):
        sweep = np.repeat(features[:50], 40, axis=0)
        sweep[:, feature_index] = np.tile(np.linspace(0, 1, 40), 50)
        return np.diff(forest.log_odds(sweep).reshape(50, 40))

    assert (
        compute_log_odds_deltas(0).min() >= -1e-12
        and compute_log_odds_deltas(1).max() <= 1e-12
    )
    assert compute_log_odds_deltas(2).min() < 0 < compute_log_odds_deltas(2).max()
    assert np.mean((forest.log_odds(features) > 0) == labels) > 0.75


def test_stratified_sample_is_bounded_weighted_and_independent_of_partitioning(spark):
    texts = {doc_id: "x" * (10_000 if doc_id == 0 else 10) for doc_id in range(100)}
    labels_df = spark.range(100).selectExpr("id AS doc_id", "int(id < 4) AS label")
    sample, repartitioned_sample = (
        to_multiset(
            sample_by_label(create_corpus_df(spark, texts, n), labels_df, 20, 120)
        )
        for n in (1, 5)
    )

    assert sample == repartitioned_sample
    assert sorted(row[1:3] for row in sample) == [(0, 8.0)] * 12 + [(1, 1.0)] * 3
