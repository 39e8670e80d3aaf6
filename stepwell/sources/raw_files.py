"""Stream raw file bytes as small rows through Hadoop file systems.

Spark's binary file reader loads a whole file into one row. The text reader streams instead and,
with decompression disabled, returns the file's bytes unchanged, split on newlines.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from stepwell.functions.sqltext import literal_list
from stepwell.session import default_setting
from stepwell.storage.filesystem import Folder

FILE_NAME_SQL = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
"""SQL for the name of a row's source file, with Spark's URL encoding removed."""

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_RAW_READ_OPTIONS = {
    "lineSep": "\n",
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    # The shaded Hadoop client bundled with Spark uses this key for the same setting.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
    "ignoreCorruptFiles": "true",
    "ignoreMissingFiles": "true",
}

# Local file system checksums fail on names with a colon, so disable them for mounted files.
_NO_LOCAL_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "fs.viewfs.enable.inner.cache": "false",
}


def is_hidden(name: str) -> bool:
    """Return whether Spark's file sources skip a file with this name."""
    return name.startswith((".", "_"))


def read_raw(
    spark: SparkSession, folder: Folder, file_names: Sequence[str]
) -> DataFrame:
    """Read one or more ``.gz`` files as rows of ``file_name`` and newline-delimited ``chunk``.

    A file's chunks are consecutive rows within one task. A read failure truncates them, which can
    be detected by comparing against the file size. Files whose names Spark would skip or misparse
    are mounted through ViewFs under a numeric alias.
    """
    unsupported_names = {name for name in file_names if is_hidden(name) or ":" in name}
    scans = []
    if paths := [
        _escape_glob(folder.child(name))
        for name in file_names
        if name not in unsupported_names
    ]:
        # By default, Spark would launch one task per path just to get the file size.
        with default_setting(
            spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
        ):
            scans.append(
                (spark.read.options(**_RAW_READ_OPTIONS).text(paths), FILE_NAME_SQL)
            )
    if mounted_names := sorted(unsupported_names):
        mount_table = f"stepwell-{uuid.uuid4().hex}"
        mount_links = {
            f"fs.viewfs.mounttable.{mount_table}.link./{index}.gz": f"{folder.uri}/{quote(name)}"
            for index, name in enumerate(mounted_names)
        }
        reader = spark.read.options(
            **_RAW_READ_OPTIONS, **_NO_LOCAL_CHECKSUM_OPTIONS, **mount_links
        )
        paths = [
            f"viewfs://{mount_table}/{index}.gz" for index in range(len(mounted_names))
        ]
        file_name_sql = f"array({literal_list(mounted_names)})[int(substring_index(_metadata.file_name, '.', 1))]"
        scans.append((reader.text(paths), file_name_sql))
    return reduce(
        DataFrame.union,
        (
            df.selectExpr(f"{name_sql} AS file_name", "binary(value) AS chunk")
            for df, name_sql in scans
        ),
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
