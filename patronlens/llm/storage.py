"""Direct file I/O from tasks, on any filesystem that Arrow supports: a local mount, HDFS, S3 or GCS.

A task may fail or run twice, so it writes to a unique hidden temporary file and renames it on
completion. Retries are idempotent: they produce the same file names with the same content.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import split

from patronlens.errors import SettingsError
from patronlens.files import Location


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path for use in tasks. Reject a non-empty folder to avoid overwriting files."""
    location = Location(spark, folder)
    if location.children():
        raise SettingsError("folder", f"must be new or empty, but {folder} has content")
    return location.qualified


def part_file_name(file_index: int, suffix: str) -> str:
    """Build a part file name for the current task. Names sort in partition order."""
    return f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}{suffix}"


def parse_partition_id(file_name: Column | str) -> Column:
    """Extract the partition id from a name generated by ``part_file_name``."""
    return split(file_name, "-")[1].cast("int")


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Open an output stream for an atomic write to ``path``, committed only on success."""
    filesystem, target_path = _resolve_filesystem(path)
    folder = posixpath.dirname(target_path)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, target_path)


def open_file(path: str) -> pa.NativeFile:
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a local path or Hadoop URI to an Arrow filesystem and a path within it.

    Hadoop does not percent-encode URI paths, and uses its own ``s3a`` scheme for S3.
    """
    scheme, _, rest = path.partition(":/")
    if not rest:
        return LocalFileSystem(), posixpath.abspath(path)
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(rest, safe='/:@')}"
    )
