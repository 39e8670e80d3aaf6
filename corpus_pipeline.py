"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes the session, the previous stage's output and the input table directory. All stages
but the last preserve the input schema, including any extra columns. Empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.llm import (
    LanguageIdentifier,
    PositionalIndex,
    find_contamination,
    jaccard_components,
    jobs,
    pack_documents,
    pseudonymise,
)
from stepwell.llm.corpus import deduplicate_by_doc_id
from stepwell.llm.language_id import UNDETERMINED
from stepwell.storage.scratch import materialize, temporary_folder, working_tables

MIN_LANGUAGE_SCORE = 0.5

_MOST_IDS_BROADCAST = 2_000_000


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that a model trained on ``lang`` scores at ``MIN_LANGUAGE_SCORE`` or above.

    Null texts and texts without letters are dropped. Rows with a null ``lang`` or id are classified
    like any other, and duplicate rows are all kept or all dropped.
    """
    predictions = LanguageIdentifier.fit(docs).identify(_wrap_rows(docs))
    is_known_language = (
        f"lang_pred <> '{UNDETERMINED}' AND score >= {MIN_LANGUAGE_SCORE}"
    )
    return _unwrap_rows(predictions.where(is_known_language))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact or near duplicates.

    Texts without words never count as duplicates. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    return _exclude_documents(
        docs, jaccard_components(docs).where("component_id <> doc_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with an item in the ``benchmark`` table.

    Null texts count as uncontaminated. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    benchmark = jobs.read_input(spark, sf_dir, "benchmark")
    with temporary_folder(spark) as temp_dir:
        index = PositionalIndex.build(docs, f"{temp_dir}/index")
        contamination = find_contamination(index, benchmark, jobs.BENCHMARK_WINDOW)
        return _exclude_documents(
            docs, materialize(contamination.where("contaminated").select("doc_id"))
        )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII in each text and update ``n_chars``. All rows and nulls are preserved."""
    pseudonymised = pseudonymise(_wrap_rows(docs), jobs.get_pseudonym_key(spark))
    if "n_chars" in docs.columns:
        n_chars = F.expr("if(n_replaced > 0, length(text), row.n_chars)")
        pseudonymised = pseudonymised.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return _unwrap_rows(pseudonymised)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack every row, returning its chunks with token ids and sequence positions."""
    chunks = pack_documents(
        docs, jobs.get_tokenizer_path(), jobs.EOD_TOKEN_ID, jobs.SEQUENCE_TOKENS
    )
    return chunks.selectExpr(*jobs.PIECE_PLACEMENT_COLUMNS, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared scratch folder, so losing an
    executor recomputes at most part of one stage. Only the final output is retained there.
    """
    docs = jobs.read_input(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with working_tables(spark) as materialize_temp:
        for _, stage in intermediate_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the other columns in a struct so operators cannot overwrite them."""
    return docs.select("text", F.struct("*").withField("text", F.lit("")).alias("row"))


def _unwrap_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Deduplicate documents by id and anti-join them with the materialized ``excluded_ids`` table.

    Spark estimates that table's size from its files, ignoring filters, and would shuffle every text
    to join a few ids. So the ids are counted and broadcast explicitly unless there are too many.
    """
    docs = deduplicate_by_doc_id(docs)
    excluded_ids = excluded_ids.selectExpr("doc_id AS dropped_id")
    if excluded_ids.count() <= _MOST_IDS_BROADCAST:
        excluded_ids = F.broadcast(excluded_ids)
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["dropped_id"], "left_anti"
    )
