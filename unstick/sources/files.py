"""Read and write small JSON documents through the Hadoop FileSystem API. Only this module uses the JVM gateway."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on a Hadoop file system. Methods take paths relative to it, which may contain slashes."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._file_system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._file_system.makeQualified(root).toString()

    def is_folder(self) -> bool:
        """Return whether the path is a directory rather than a file."""
        return self._file_system.getFileStatus(
            self._hadoop_path(self.path)
        ).isDirectory()

    def version(self) -> tuple[int, int, int]:
        """Return the modification time, file count and total size in bytes."""
        root = self._hadoop_path(self.path)
        summary = self._file_system.getContentSummary(root)
        return (
            self._file_system.getFileStatus(root).getModificationTime(),
            summary.getFileCount(),
            summary.getLength(),
        )

    def exists(self, rel_path: str) -> bool:
        return self._file_system.exists(self._resolve(rel_path))

    def children(self, rel_path: str) -> list[str]:
        """Return the sorted non-hidden entries of a subdirectory, or an empty list if it does not exist."""
        names = (status.getPath().getName() for status in self._list(rel_path))
        return sorted(child for child in names if not child.startswith((".", "_")))

    def count(self, rel_path: str) -> int:
        """Count the entries in a subdirectory without fetching their names."""
        return len(self._list(rel_path))

    def read(self, rel_path: str) -> Any | None:
        """Read a JSON document, or return None if it does not exist."""
        if not self.exists(rel_path):
            return None
        stream = self._file_system.open(self._resolve(rel_path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_once(self, rel_path: str, document: Any) -> Any:
        """Write a JSON document unless the file already exists, and return the stored document.

        The content is written to a hidden temporary file and then renamed, so readers never see a partial write.
        """
        target_path = self._resolve(rel_path)
        temp_path = self._hadoop_path(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            self._file_system.delete(temp_path, False)
        stored_document = self.read(rel_path)
        if stored_document is None:
            raise OSError(f"could not create {self.path}/{rel_path}")
        return stored_document

    def new_temporary_subfolder(self) -> str:
        """Create a randomly named subdirectory that is deleted when the Spark application exits."""
        temp_dir = self._resolve(uuid.uuid4().hex)
        self._file_system.mkdirs(temp_dir)
        self._file_system.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def _list(self, rel_path: str):
        return (
            self._file_system.listStatus(self._resolve(rel_path))
            if self.exists(rel_path)
            else []
        )

    def _resolve(self, rel_path: str):
        return self._hadoop_path(f"{self.path}/{rel_path}")
