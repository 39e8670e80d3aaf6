"""Helpers for running vectorised Python functions over text in size-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.executors import ship_package
from stepwell.llm.kernels.arrays import lengths_to_offsets, iter_row_chunks

SLICE_BYTES = 1 << 20
"""Bytes of text a task processes at once. Intermediate arrays need tens of times as much memory."""

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8_000_000

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "ARRAY<INT>": pa.list_(pa.int32()),
    "ARRAY<BIGINT>": pa.list_(pa.int64()),
}


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and lower the Arrow batch size unless it is already configured.

    The JVM and Python hold several off-heap copies of each batch, so Spark's default of 64 MB costs
    hundreds of megabytes per core.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)


@cache
def arrow_schema(schema: str) -> pa.Schema:
    """Parse a DDL string of ``name TYPE`` pairs into an Arrow schema.

    The string is parsed by hand because executors have no SparkSession to do the conversion.
    """
    fields = (field.split() for field in schema.split(","))
    return pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields])


def batch_from_columns(schema: str, *columns: Sequence) -> pa.RecordBatch:
    """Build a record batch with the given schema from array-like columns."""
    fields = arrow_schema(schema)
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, fields, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=fields)


def batch_from_rows(schema: str, rows: Iterable[tuple]) -> pa.RecordBatch:
    """Build a record batch with the given schema from row tuples."""
    return batch_from_columns(
        schema, *(list(zip(*rows)) or [()] * len(arrow_schema(schema)))
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` of ``text``; a single text is never split."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in iter_row_chunks(lengths_to_offsets(text_sizes), max_bytes):
            yield batch.slice(start, end - start)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each size-bounded slice of a DataFrame that has a ``text`` column."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(func, iter_text_slices(batches, max_bytes)), schema
    )


def annotate(
    docs: DataFrame,
    compute_columns: Callable[[pa.Array], Sequence[Sequence]],
    schema: str,
) -> DataFrame:
    """Add the columns ``compute_columns`` derives from ``text``, replacing any of the same name.

    Only the text column is sent to Python, and there is no shuffle. ``compute_columns`` receives
    null text as an empty string and invalid UTF-8 bytes as U+FFFD.
    """

    def annotate_batch(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                batch_from_columns(
                    schema, *compute_columns(rows["text"])
                ).to_struct_array()
                for rows in slices
            ]
        )

    prepare_session(docs.sparkSession)
    annotate_udf = F.arrow_udf(annotate_batch, schema)
    annotations_col = annotate_udf(F.expr("make_valid_utf8(coalesce(text, ''))"))
    return docs.drop(*arrow_schema(schema).names).select(
        "*", F.inline(F.array(annotations_col))
    )
