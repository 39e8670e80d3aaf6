"""Select rows from a stored table without shuffling full rows.

The filter runs once, reading only the columns it needs, and its matches are recorded as bitmaps
keyed by file and row position. The bitmaps are then broadcast-joined to the files in bounded
batches, so full rows are never shuffled and files with no matches are not read again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, groupby
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.sqltext import literal_list
from stepwell.storage.scratch import materialize
from stepwell.storage.store import Part, Staged, Store, Transaction

SELECTED_COLUMN = "_chosen"

WORDS_PER_BROADCAST = 1_000_000
"""Target number of 64-bit bitmap words to broadcast per job, roughly tens of megabytes."""

RowFilter = Callable[[DataFrame], DataFrame]

_ROW_POSITION_COLUMNS = (
    "_metadata.file_path AS _file",
    "_metadata.row_index DIV 64 AS _word",
    "int(_metadata.row_index % 64) AS _bit",
)


def extract_marked_files(
    txn: Transaction, table: str, row_filter: RowFilter
) -> Iterator[DataFrame]:
    """Drop the files with rows matching ``row_filter`` from a table, and yield all their rows.

    Yields one DataFrame per batch of files, with :data:`SELECTED_COLUMN` true for matching rows.
    """
    store, parts = txn.store, txn.base.parts(table)
    if not parts:
        return
    table_df = store.read(table, parts)
    bitmap_df = materialize(
        row_filter(table_df.selectExpr("*", *_ROW_POSITION_COLUMNS))
        .groupBy("_file", "_word")
        .agg(F.expr("bit_or(shiftleft(1L, _bit)) AS _marks"))
    )
    file_stats_df = bitmap_df.groupBy(F.col("_file").alias("uri")).agg(
        F.expr("count(1) AS words"),
        F.expr("sum(bit_count(_marks)) AS chosen"),
        F.expr("(max(_word) + 1) * 64 AS spanned"),
    )
    # Safe to collect: one row per file, no more than the driver already holds to plan the scan.
    file_stats = sorted(file_stats_df.collect())
    if not file_stats:
        return

    file_index = index_files_by_path(store, table, parts)
    matched_paths = {_uri_to_path(stats.uri) for stats in file_stats}
    affected_parts = {file_index[path][0] for path in matched_paths}
    retained_files = [
        file
        for path, (part, file) in file_index.items()
        if part in affected_parts and path not in matched_paths
    ]
    txn.drop(affected_parts)
    txn.add(Staged(table, table_df.schema, retained_files))

    stats_with_running_total = zip(
        file_stats, accumulate(stats.words for stats in file_stats)
    )
    for _, file_batch in groupby(
        stats_with_running_total, key=lambda pair: pair[1] // WORDS_PER_BROADCAST
    ):
        uris, _, selected_counts, spanned_counts = zip(
            *(stats for stats, _ in file_batch)
        )
        join_key_exprs = ("xxhash64(_file) AS _key", "_word")
        batch_bitmap_df = bitmap_df.where(
            f"_file IN ({literal_list(uris)})"
        ).selectExpr(*join_key_exprs, "_marks")
        yield (
            store.read(table, [file_index[_uri_to_path(uri)][1] for uri in uris])
            .selectExpr("*", *_ROW_POSITION_COLUMNS)
            .selectExpr("* EXCEPT (_file, _word)", *join_key_exprs)
            .join(F.broadcast(batch_bitmap_df), ["_key", "_word"], "left")
            .withColumn(SELECTED_COLUMN, F.expr("bit_get(_marks, _bit) <=> 1"))
            .withMetadata(
                SELECTED_COLUMN, {"share": sum(selected_counts) / sum(spanned_counts)}
            )
            .drop("_key", "_word", "_bit", "_marks")
        )


def estimate_selected_fraction(df: DataFrame) -> float:
    """Estimate the fraction of selected rows in a batch from :func:`extract_marked_files`.

    This uses column metadata and needs no scan. Each file is counted only up to its last non-zero
    bitmap word.
    """
    return df.schema[SELECTED_COLUMN].metadata["share"]


def index_files_by_path(
    store: Store, table: str, parts: Sequence[Part]
) -> dict[str, tuple[Part, Part]]:
    """Map each file path in ``parts`` to its containing part and a part for that file alone."""
    names_by_folder = defaultdict(list)
    for path in map(
        PurePosixPath, map(_uri_to_path, store.read(table, parts).inputFiles())
    ):
        names_by_folder[str(path.parent)].append(path.name)
    file_index = {}
    for part in parts:
        path = _uri_to_path(store.uri(part))
        if path not in names_by_folder:
            file_index[path] = part, part
        for name in names_by_folder.get(path, ()):
            file_index[f"{path}/{name}"] = part, part._replace(
                path=f"{part.path}/{name}"
            )
    return file_index


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)
