"""Decompress gzip files into lines in bounded memory, reporting each file's integrity status."""

from __future__ import annotations

import time
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc

INTACT = "intact"
DAMAGED = "not a complete gzip file"
UNREADABLE = "could not be read"

SCHEMA = "file_name STRING, line_id BIGINT, line BINARY, verdict STRING, inflate_seconds DOUBLE"
"""Line rows have a null ``verdict``. Each file ends with one status row with a null ``line``."""

_ARROW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "line_id": pa.int64(),
        "line": pa.binary(),
        "verdict": pa.string(),
        "inflate_seconds": pa.float64(),
    }
)
_DECOMPRESS_CHUNK_BYTES = 8 << 20


def inflate_files(
    sizes: Mapping[str, int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decompress raw file chunks into :data:`SCHEMA` rows, given the expected file ``sizes``."""
    for name, segments in groupby(_join_file_chunks(batches), key=itemgetter(0)):
        decompressor = _GzipDecompressor(name)
        for index, (_, content) in enumerate(segments):
            yield from decompressor.feed(b"\n" + content if index else content)
        # Restore the trailing newline that the text reader drops.
        if decompressor.received == sizes[name] - 1:
            yield from decompressor.feed(b"\n")
        yield from decompressor.close(sizes[name])


def _join_file_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Join each file's consecutive chunks within a batch, yielding ``(file_name, bytes)``."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_name"])
        run_bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for name, (start, end) in zip(runs.values.to_pylist(), run_bounds):
            chunks = pa.ListArray.from_arrays([start, end], batch["chunk"])
            yield name, pc.binary_join(chunks, b"\n")[0].as_py()


class _GzipDecompressor:
    """Streaming decompressor for a single file, which may contain multiple gzip members."""

    def __init__(self, name: str) -> None:
        self.received = 0
        self._name = name
        self._member = None
        self._is_damaged = False
        self._unfinished_line = b""
        self._lines = 0
        self._seconds = 0.0

    def feed(self, compressed: bytes) -> Iterator[pa.RecordBatch]:
        self.received += len(compressed)
        while compressed and not self._is_damaged:
            start_time = time.perf_counter()
            if self._member is None or self._member.eof:
                self._member = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
            try:
                decompressed = self._member.decompress(
                    compressed, _DECOMPRESS_CHUNK_BYTES
                )
            except zlib.error:
                decompressed, self._is_damaged = b"", True
            compressed = self._member.unused_data or self._member.unconsumed_tail
            lines = pc.split_pattern(
                pa.array([self._unfinished_line + decompressed]), b"\n"
            ).flatten()
            self._unfinished_line = lines[-1].as_py()
            self._seconds += time.perf_counter() - start_time
            yield self._numbered(lines[:-1])

    def close(self, expected_size: int) -> Iterator[pa.RecordBatch]:
        status = DAMAGED if self.received == expected_size else UNREADABLE
        if self.received == expected_size and not self._is_damaged and self._member.eof:
            status = INTACT
            if self._unfinished_line:
                yield self._numbered(pa.array([self._unfinished_line]))
        status_row = {
            "file_name": self._name,
            "verdict": status,
            "inflate_seconds": self._seconds,
        }
        yield pa.RecordBatch.from_pylist([status_row], _ARROW_SCHEMA)

    def _numbered(self, lines: pa.Array) -> pa.RecordBatch:
        count = len(lines)
        line_ids = pc.cumulative_sum(pa.repeat(1, count), self._lines)
        self._lines += count
        null_columns = [pa.nulls(count, pa.string()), pa.nulls(count, pa.float64())]
        columns = [pa.repeat(self._name, count), line_ids, lines, *null_columns]
        return pa.RecordBatch.from_arrays(columns, schema=_ARROW_SCHEMA)
