"""Jobs that run each operator with its production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text). Models are trained on 80% of the ids; ``held_out`` marks the rest,
which are reserved for evaluation.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession

from stepwell.llm.corpus import HOLDOUT_CONDITION, get_training_split
from stepwell.llm.decontamination import find_contamination
from stepwell.llm.jaccard_join import jaccard_components
from stepwell.llm.language_id import LanguageIdentifier
from stepwell.llm.packing import pack_documents
from stepwell.llm.positional_index import PositionalIndex
from stepwell.llm.pseudonyms import pseudonymise
from stepwell.llm.quality_grades import QualityGrader
from stepwell.llm.quality_rules import QualityRules
from stepwell.llm.substring_dedup import remove_repeated_passages
from stepwell.llm.suffix_dedup import remove_repeated_bytes
from stepwell.llm.toxicity import ToxicityModel
from stepwell.sources.tables import table_path

BENCHMARK_WINDOW = 10
SEQUENCE_TOKENS = 4096
EOD_TOKEN_ID = 1
PSEUDONYM_KEY_CONF = "spark.stepwell.pseudonyms.secret"
PIECE_PLACEMENT_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "crc32(ids) AS ids_crc32",
    "sequence_id",
    "offset",
)

_DEMO_KEY = "not a secret"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key, or warn and fall back to an insecure demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        warnings.warn(
            f"anyone can undo the pseudonyms; set {PSEUDONYM_KEY_CONF}", stacklevel=2
        )
    return key or _DEMO_KEY


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents; return counts and a hash of the kept text."""
    normalised_text = (
        r"trim(regexp_replace(kept_text, '[\\t-\\r ]{2,}|[\\t-\\r]', ' '))"
    )
    return remove_repeated_passages(
        read_input(spark, data_dir, "documents"), 50
    ).selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalised_text}, 256) AS kept_sha256"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte spans seen in earlier documents; return counts and a hash of the kept data."""
    return remove_repeated_bytes(
        read_input(spark, data_dir, "documents"), 50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and confidence score."""
    docs = read_input(spark, data_dir, "documents")
    predictions = LanguageIdentifier.fit(get_training_split(docs)).identify(docs)
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "lang_pred", "score"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether P(grade >= 1) is at least 0.5.

    The two labels map to three grades: 0 is low quality, 1 is good but toxic, and 2 is good.
    """
    docs = read_input(spark, data_dir, "documents")
    ratings = get_training_split(read_input(spark, data_dir, "labels")).selectExpr(
        "doc_id", "if(quality = 0, 0, 1 + quality - toxic) AS grade"
    )
    predictions = QualityGrader.fit(docs, ratings).grade(docs, at_least=1)
    return predictions.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "expected_grade",
        "tail_probability",
        "tail_probability >= 0.5 AS kept",
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with pseudonyms and count the replacements."""
    docs = read_input(spark, data_dir, "documents")
    return pseudonymise(docs, get_pseudonym_key(spark)).select(
        "doc_id", "text", "n_replaced"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs = read_input(spark, data_dir, "documents")
    model = ToxicityModel.fit(
        get_training_split(docs), read_input(spark, data_dir, "labels")
    )
    return model.score(docs).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.8 on 5-word shingles."""
    return jaccard_components(read_input(spark, data_dir, "documents"), 0.8, 5)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's 10-gram overlap with the benchmark and the items it matches."""
    index = PositionalIndex.build(read_input(spark, data_dir, "documents"))
    overlap_df = find_contamination(
        index, read_input(spark, data_dir, "benchmark"), BENCHMARK_WINDOW
    )
    return overlap_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    docs = read_input(spark, data_dir, "documents")
    rules = QualityRules.fit(
        docs, get_training_split(read_input(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return rules.apply(docs).select(
        "doc_id", *count_columns, "base_failed", "kept", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and its checksum."""
    docs = read_input(spark, data_dir, "documents")
    pieces = pack_documents(docs, get_tokenizer_path(), EOD_TOKEN_ID, SEQUENCE_TOKENS)
    return pieces.selectExpr(*PIECE_PLACEMENT_COLUMNS)
