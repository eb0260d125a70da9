"""Access to folders and small files, such as manifests and commit records, on any Hadoop-compatible storage."""

import json
from contextlib import closing
from dataclasses import asdict
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path and its Hadoop `FileSystem`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._new_path(path)
        self.files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        # A fully qualified URI resolves the same way on every node.
        self.uri: str = self.files.makeQualified(jvm_path).toString()

    def path(self, name: str = "."):
        """Return the Hadoop `Path` for an entry in this folder."""
        return self._new_path(f"{self.uri}/{name}")

    def exists(self, name: str = ".") -> bool:
        return self.files.exists(self.path(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, or None if nothing matches."""
        statuses = self.files.globStatus(self.path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def row_groups(self, name: str, min_bytes: int) -> int | None:
        """Return a Parquet file's row group count, or None for a directory or a file smaller than `min_bytes`."""
        status = self.files.getFileStatus(self.path(name))
        if status.isDirectory() or status.getLen() < min_bytes:
            return None
        parquet = self._jvm.org.apache.parquet.hadoop
        reader = parquet.ParquetFileReader.open(
            parquet.util.HadoopInputFile.fromStatus(status, self.files.getConf())
        )
        with closing(reader):
            return reader.getRowGroups().size()

    def read_json(self, name: str) -> dict:
        return json.loads(self.read_bytes(name))

    def read_bytes(self, name: str) -> bytes:
        with closing(self.files.open(self.path(name))) as stream:
            return stream.readAllBytes()

    def write_json(self, name: str, content: object) -> None:
        """Write or overwrite a JSON file, serializing dataclasses as objects."""
        self.write_bytes(name, json.dumps(content, indent=1, default=asdict).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        with closing(self.files.create(self.path(name), True)) as stream:
            stream.write(content)

    def publish_json(self, folder: str, name: str, content: object) -> bool:
        """Atomically create a folder containing one JSON file. Return False if the folder already exists.

        Renaming a file may overwrite the destination, but renaming a folder onto an existing one nests it inside.
        Exactly one of two concurrent writers therefore succeeds, and the other can detect the conflict.
        """
        temp_dir = f".draft-{uuid4().hex}"
        self.write_json(f"{temp_dir}/{name}", content)
        self.files.mkdirs(self.path(folder).getParent())
        renamed = self.files.rename(self.path(temp_dir), self.path(folder))
        leftover_path = self.path(f"{folder}/{temp_dir}" if renamed else temp_dir)
        if not self.files.exists(leftover_path):
            return True
        self.files.delete(leftover_path, True)
        if not self.files.exists(self.path(f"{folder}/{name}")):
            raise OSError(f"{self.uri}/{folder} could not be published")
        return False
