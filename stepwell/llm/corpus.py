"""Shared corpus helpers: deduplication by id, train/holdout splits and stratified sampling.

A corpus is any DataFrame with an integer ``doc_id`` column and a ``text`` column.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.storage.scratch import materialize

HOLDOUT_CONDITION = "crc32(CAST(doc_id AS STRING)) % 5 = 0"
"""Selects 20% of ids for evaluation. A null id evaluates to null, so it is in neither split."""

MAX_LABELS = 256


def get_training_split(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.where(f"NOT {HOLDOUT_CONDITION}")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a key.

    Rows with a null id are dropped. Among duplicates, the row with the greatest text is kept.
    If there are no duplicates, only the ids are shuffled.
    """
    valid_df = docs.where("doc_id IS NOT NULL")
    if (
        valid_df.groupBy("doc_id")
        .agg(F.expr("count(1) AS copies"))
        .where("copies > 1")
        .isEmpty()
    ):
        return valid_df
    max_row = F.max_by(F.struct("*"), F.struct("text", F.to_json(F.struct("*"))))
    return valid_df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` via :func:`deduplicate_by_doc_id`; null texts become empty."""
    return deduplicate_by_doc_id(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
        )
    )


def count_blocks(texts: DataFrame, block_bytes: int) -> int:
    """Return the number of ``block_bytes`` blocks needed, with 32 bytes of overhead per row."""
    (total_bytes,) = texts.selectExpr(
        "sum(32L + coalesce(octet_length(text), 0))"
    ).first()
    return max(1, math.ceil((total_bytes or 0) / block_bytes))


def sample_by_label(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int,
    bytes_per_label: int | None = None,
) -> DataFrame:
    """Return a bounded stratified sample with ``doc_id``, full ``text``, ``label`` and ``weight``.

    ``labels`` has ``doc_id`` and ``label`` columns. Null labels are ignored, and the maximum label
    is used if an id has several. Documents are selected in id hash order, so the sample does not
    depend on partitioning. ``weight`` is the number of labelled documents each row represents.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id")
    texts = docs.selectExpr("doc_id", "make_valid_utf8(coalesce(text, '')) AS text")
    size_expr = "octet_length(text)" if bytes_per_label else "0"
    candidates = materialize(
        texts.groupBy("doc_id")
        .agg(F.expr(f"max({size_expr}) AS size"))
        .where(f"size <= {bytes_per_label or 0}")
        .join(labels_by_doc.agg(F.max("label").alias("label")), "doc_id")
    )
    label_counts = candidates.groupBy("label").agg(F.expr("count(1) AS labelled"))
    if label_counts.count() > MAX_LABELS:
        raise ValueError(f"a sample can have at most {MAX_LABELS} different labels")
    # Hashes are uniform, so this threshold keeps about twice the required rows at any input size.
    oversampled = (
        candidates.join(F.broadcast(label_counts), "label")
        .selectExpr("*", "xxhash64(doc_id) AS draw")
        .where(f"draw / pow(2, 64) + 0.5 <= {2 * rows_per_label + 50} / labelled")
        .toArrow()
    )
    sample_df = docs.sparkSession.createDataFrame(
        _limit_per_label(oversampled, rows_per_label, bytes_per_label or 0)
    )
    return (
        texts.join(F.broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.max("text").alias("text"))
    )


def _limit_per_label(candidates: pa.Table, max_rows: int, max_bytes: int) -> pa.Table:
    """Return the id, label and weight of the candidates within each label's row and byte limits."""
    ranked = candidates.to_pandas().sort_values(["draw", "doc_id"])
    sizes = ranked.groupby("label")["size"]
    selected = ranked[(sizes.cumcount() < max_rows) & (sizes.cumsum() <= max_bytes)]
    weights = selected["labelled"] / selected.groupby("label")["draw"].transform("size")
    sample = candidates.select(["doc_id", "label"]).take(selected.index.to_numpy())
    return sample.append_column("weight", pa.array(weights, pa.float64()))
