"""Tests for loading gzip archives. The files are synthetic, and some are deliberately corrupted."""

import gzip

import pyarrow as pa
import pytest

from stepwell import DayRange
from stepwell.sources.archive_folder import read_archives, with_integrity_status
from stepwell.sources.gzip_lines import DAMAGED, INTACT, UNREADABLE, inflate_files
from stepwell.storage.filesystem import Folder
from tests.support import gzip_lines, line, collect_as_dict

DAY = "2024-03-27"
DAY_RANGE = DayRange.parse(DAY, DAY)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "hourly archives").mkdir()
    return tmp_path / "hourly archives"


def name(hour):
    return f"{DAY}-{hour}.json.gz"


def write_archive_files(folder, content_by_hour):
    for hour, content in content_by_hour.items():
        (folder / name(hour)).write_bytes(content)


def test_large_files_are_streamed_and_split_across_partitions(spark, folder):
    lines = [line(github_id) for github_id in range(20_000)]
    write_archive_files(
        folder,
        {0: gzip_lines(lines), 1: gzip_lines(lines)[:-1], 2: gzip_lines(lines[:1])},
    )

    archives = read_archives(
        spark, folder, Folder(spark, folder).files(".gz"), bytes_per_task=1000
    )

    intact_by_file = collect_as_dict(
        with_integrity_status(archives.files, archives.lines).select(
            "file_name", "intact"
        )
    )
    assert intact_by_file == {(name(0),): True, (name(1),): False, (name(2),): True}
    lines_df = archives.lines.selectExpr("*", "spark_partition_id() AS task")
    rows = lines_df.where("verdict IS NULL").collect()
    large_file_rows = sorted(
        (row.line_id, row.line, row.task) for row in rows if row.file_name == name(0)
    )
    assert [text for _, text, _ in large_file_rows] == lines
    assert (
        len({task for *_, task in large_file_rows}) > 1
        or spark.sparkContext.defaultParallelism == 1
    )


def test_large_and_small_files_are_read_via_session_hadoop_filesystem(spark, tmp_path):
    (tmp_path / name(0)).write_bytes(
        gzip_lines(line(github_id) for github_id in range(3000))
    )
    (tmp_path / "_small.json.gz").write_bytes(gzip_lines([line(1)]))
    mount_key = "fs.viewfs.mounttable.archive-store.link./hours"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    mount_uri = "viewfs://archive-store/hours"

    files = Folder(spark, mount_uri).files(".gz")
    lines_df = read_archives(spark, mount_uri, files, bytes_per_task=1000).lines
    assert collect_as_dict(lines_df.groupBy("verdict").count()) == {
        (None,): 3001,
        (INTACT,): 2,
    }


@pytest.mark.parametrize("rows_per_batch", [1, 1000])
def test_decompressed_batch_size_is_bounded_for_highly_compressed_files(rows_per_batch):
    # This uncompressed size makes the gzip trailer, and therefore the file, end with a line feed.
    content = gzip.compress((b"x" * 1023 + b"\n") * (10 << 14))
    chunks = content.split(b"\n")
    assert chunks.pop() == b""
    batches = pa.table({"file_name": ["f"] * len(chunks), "chunk": chunks}).to_batches(
        rows_per_batch
    )

    batch_stats = [
        (len(batch), batch["verdict"][-1:])
        for batch in inflate_files({"f": len(content)}, batches)
    ]
    assert sum(count for count, _ in batch_stats) == (10 << 14) + 1
    assert max(count for count, _ in batch_stats) <= 8 << 10
    assert batch_stats[-1][1].to_pylist() == [INTACT]
