"""Read and write small files through Spark's configured Hadoop file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``Path`` and ``FileSystem`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path, self._fs = resolve_hadoop_path(spark, path)

    def is_local(self) -> bool:
        """Return whether the directory uses the local file system (the ``file`` scheme)."""
        return self._fs.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or ``None``."""
        entries = self._fs.globStatus(self._path.suffix(f"/{pattern}"))
        return entries[-1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._fs.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path.suffix(f"/{temp_name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target already exists."""
        source = self._path.suffix(f"/{name}")
        target = self._path.suffix(f"/{new_name}")
        if self._fs.exists(target):
            raise FileExistsError(target.toString())
        if not self._fs.rename(source, target):
            raise OSError(f"could not rename {source.toString()} to {new_name}")
