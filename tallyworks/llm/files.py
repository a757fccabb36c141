"""Binary file I/O for Spark tasks on a shared file system."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from tallyworks.sources.folders import Folder, resolve_hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so Spark and every task resolve the same location."""
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its qualified path. Raise if it is not empty."""
    if Folder(spark, path).names():
        raise FileExistsError(f"{path} is not empty")
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so task retries are safe."""
    file_system, fs_path = _resolve_filesystem(path)
    temp_path = posixpath.join(posixpath.dirname(fs_path), f".draft-{uuid.uuid4().hex}")
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, fs_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if path.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", path)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))
