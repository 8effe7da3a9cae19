"""Executor-side checks of Parquet files on storage.

Runs inside ``mapInArrow``; depends on pyarrow alone so it can be shipped by
value.  Each file is opened through ``pyarrow.fs`` (local disk, HDFS and
object stores).  The signature check reads its first and last four bytes, the
row count decodes it one row group at a time.
"""

from __future__ import annotations

import io

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq

_MAGIC = b"PAR1"


def _locate(uri: str) -> tuple[pafs.FileSystem, str]:
    # pyarrow knows the object store that Hadoop calls s3a or s3n as s3.
    scheme, colon, rest = uri.partition("://")
    return pafs.FileSystem.from_uri(f"s3{colon}{rest}" if scheme in ("s3a", "s3n") else uri)


def _signature(uri: str) -> tuple[int | None, bool]:
    """Size and verdict of one file.

    An address type that pyarrow does not know, or a read that fails, raises:
    neither says anything about the file.
    """
    fs, path = _locate(uri)
    info = fs.get_file_info(path)
    if info.type != pafs.FileType.File:
        return None, False
    size = info.size
    if size < 2 * len(_MAGIC):
        return size, False
    with fs.open_input_file(path) as f:
        head = f.read_at(len(_MAGIC), 0)
        tail = f.read_at(len(_MAGIC), size - len(_MAGIC))
    return size, head == _MAGIC and tail == _MAGIC


def signature_batches(batches):
    """For each ``file_name``: its size (null when missing) and whether its marks are right."""
    for batch in batches:
        names = batch.column(batch.schema.get_field_index("file_name")).to_pylist()
        checked = [_signature(n) for n in names]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(names, pa.string()),
                pa.array([c[0] for c in checked], pa.int64()),
                pa.array([c[1] for c in checked], pa.bool_()),
            ],
            names=["file_name", "size", "signature_ok"],
        )


class ReadFailed(Exception):
    """Storage did not deliver the bytes of a file, which says nothing about the file."""


class _Source(io.RawIOBase):
    """A file for the Parquet reader whose failed reads cannot be taken for damaged content."""

    def __init__(self, file):
        self._file = file

    def _ask(self, call, *args):
        try:
            return call(*args)
        except OSError as err:
            raise ReadFailed(str(err)) from err

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        return self._ask(self._file.read, None if size is None or size < 0 else size)

    def seek(self, offset: int, whence: int = 0) -> int:
        return self._ask(self._file.seek, offset, whence)

    def tell(self) -> int:
        return self._file.tell()


def _decoded_rows(file, columns: list[str]) -> int:
    """Rows of an open file whose every page decodes, 0 when any page is damaged; a failed read raises."""
    try:
        parquet = pq.ParquetFile(_Source(file))
        known = [c for c in columns if c in parquet.schema_arrow.names]
        return sum(parquet.read_row_group(i, known).num_rows for i in range(parquet.num_row_groups))
    except (pa.ArrowException, OSError):
        return 0


def _readable_rows(uri: str, columns: list[str]) -> int:
    """Rows that decode from the file at an address; 0 when it is missing or damaged."""
    if not _signature(uri)[1]:
        return 0
    fs, path = _locate(uri)
    with fs.open_input_file(path) as f:
        return _decoded_rows(f, columns)


def readable_batches(columns: list[str]):
    """For each ``file_name``: how many rows can be decoded from it."""

    def count(batches):
        for batch in batches:
            names = batch["file_name"].to_pylist()
            counts = [_readable_rows(name, columns) for name in names]
            yield pa.RecordBatch.from_pydict({"file_name": names, "n_readable_rows": pa.array(counts, pa.int64())})

    return count
