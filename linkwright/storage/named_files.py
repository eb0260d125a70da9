"""I/O for files with custom names, which Spark's writers cannot produce.

Tasks read and write the files directly, driven by a DataFrame of file names. No directory listing is needed, so
the number of files is not limited by driver memory.
"""

import hashlib
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame

from linkwright.session import map_partitions
from linkwright.storage.location import Location

_UNSAFE_NAME_PATTERN = re.compile(
    r"\.{0,2}|.*[/\x00].*|renamed-[0-9a-f]{64}", re.DOTALL
)
_MAX_NAME_BYTES = 255


def sanitize_file_name(name: str) -> str:
    """Return `name` if it is a safe file name, otherwise a hash-based replacement. Distinct names stay distinct."""
    if len(name.encode()) <= _MAX_NAME_BYTES and not _UNSAFE_NAME_PATTERN.fullmatch(
        name
    ):
        return name
    return "renamed-" + hashlib.sha256(name.encode()).hexdigest()


class Folder:
    """Executor-side access to a folder. `uri` must include a scheme, such as `hdfs:`, `s3a:` or `file:`."""

    def __init__(self, uri: str) -> None:
        self.files, self._path = fs.FileSystem.from_uri(
            quote(re.sub(r"\As3a:", "s3:", uri), safe=":/@")
        )
        self._created = False

    def path(self, name: str) -> str:
        return f"{self._path}/{sanitize_file_name(name)}"

    def size(self, name: str) -> int | None:
        return self.files.get_file_info(self.path(name)).size

    def reading(self, name: str) -> NativeFile:
        return self.files.open_input_file(self.path(name))

    def read(self, name: str) -> bytes | None:
        try:
            with self.reading(name) as file:
                return file.read()
        except FileNotFoundError:
            return None

    @contextmanager
    def writing(self, name: str) -> Iterator[NativeFile]:
        """Open a file for an atomic write, so that task failures and duplicate attempts are safe."""
        if not self._created:
            self.files.create_dir(self._path)
            self._created = True
        temp_path = f"{self._path}/.{uuid4().hex}"
        with self.files.open_output_stream(temp_path, compression=None) as file:
            yield file
        self.files.move(temp_path, self.path(name))

    def write(self, name: str, content: bytes) -> None:
        with self.writing(name) as file:
            file.write(content)


def repartition_file_names(names_df: DataFrame) -> DataFrame:
    """Repartition across all cores. Spark sizes partitions by the tiny rows, not the files, leaving cores idle."""
    return names_df.repartition(
        names_df.sparkSession.sparkContext.defaultParallelism, "file_name"
    )


def write_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Return the rows without `body`. Evaluating the result writes each `body` to the UTF-8 file `file_name`."""
    uri = Location(files_df.sparkSession, folder).uri

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        target = Folder(uri)
        for row in rows:
            target.write(row["file_name"], row.pop("body").encode())
            yield row

    return map_partitions(
        files_df, write_partition, files_df.drop("body").schema.simpleString()
    )


def read_files(names_df: DataFrame, folder: str) -> DataFrame:
    """Add a `body` column with the text of the file `file_name`, or null if the file is missing."""
    uri = Location(names_df.sparkSession, folder).uri

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        source = Folder(uri)
        return ({**row, "body": source.read(row["file_name"])} for row in rows)

    schema = names_df.selectExpr("*", "'' AS body").schema.simpleString()
    return map_partitions(repartition_file_names(names_df), read_partition, schema)
