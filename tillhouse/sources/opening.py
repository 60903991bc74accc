"""Open drop folder files on executors and distinguish file errors from storage failures."""

from __future__ import annotations

import io
import os
import sys
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROW_BATCH_SIZE = 16


class StorageError(Exception):
    """Raised when a read fails in the storage layer. Does not imply that the file is corrupt."""


# A missing or inaccessible file is marked as failed, and processing continues for the other files.
FILE_ACCESS_ERRORS = (FileNotFoundError, PermissionError)
# These never indicate a bad file. They fail the task so that Spark retries it.
RESOURCE_ERRORS = (StorageError, MemoryError, pa.ArrowCapacityError)


class _StorageReader(io.BufferedReader):
    """A reader that wraps I/O failures in `StorageError`, since decoders also raise `OSError` for corrupt data."""

    def read(self, size: int | None = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as error:
            raise StorageError(str(error)) from error


def open_file(fs: FileSystem, path: str) -> BinaryIO:
    try:
        return _StorageReader(fs.open_input_file(path))
    except FILE_ACCESS_ERRORS:
        raise
    except OSError as error:
        raise StorageError(str(error)) from error


def list_files(fs: FileSystem, folder: str) -> Iterator[tuple[str, int]]:
    """Yield the name and size of each file in a folder. Arrow lists eagerly, so local folders use lazy `os.scandir`."""
    if not isinstance(fs, LocalFileSystem):
        yield from (
            (info.base_name, info.size)
            for info in fs.get_file_info(FileSelector(folder))
            if info.is_file
        )
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                if entry.is_file():
                    yield entry.name, entry.stat().st_size


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting small slices at a time because each row may hold an entire file."""
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch.slice(start, _ROW_BATCH_SIZE).to_pylist()


def format_error(error: Exception) -> str:
    """Format an exception as valid UTF-8 text for the load summary."""
    return f"{type(error).__name__}: {str(error).encode(errors='replace').decode()}"
