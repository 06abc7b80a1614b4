"""Hadoop file system helpers for operations that the Spark API does not expose."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def count_row_groups(spark: SparkSession, uri: str) -> int:
    """Count a Parquet file's row groups, given its `DataFrame.inputFiles` URI. Reads only the footer."""
    apache = spark._jvm.org.apache
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    path = apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    parquet = apache.parquet.hadoop
    reader = parquet.ParquetFileReader.open(
        parquet.util.HadoopInputFile.fromPath(path, conf)
    )
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()


@dataclass
class ScopedFolder:
    """Handle for a temporary directory. Set `keep` to skip cleanup when the context exits."""

    keep: bool = False


class FileSystem:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.is_local = self._fs.getUri().getScheme() == "file"

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        return bool(self._fs.globStatus(self._path(pattern)))

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, excluding dotfiles, or [] if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith("."))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file. Fails if the destination exists."""
        if self.exists(new_path) or not self._fs.rename(
            self._path(path), self._path(new_path)
        ):
            raise OSError(f"could not rename {path} to {new_path}")

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str = "") -> None:
        """Create a small text file. Fails if the file exists."""
        self._create(path, text.encode())

    def publish_file(self, directory: str, suffix: str, content: bytes) -> str:
        """Atomically add a file to a directory and return its path. Readers never see a partial write."""
        filename = f"part-{uuid.uuid4().hex}{suffix}"
        self._create(f"{directory}/.{filename}", content)
        self.rename(f"{directory}/.{filename}", f"{directory}/{filename}")
        return f"{directory}/{filename}"

    def publish_folder(self, directory: str, filename: str, text: str) -> None:
        """Atomically create a directory containing one file. With concurrent writers, the first wins."""
        staging_dir = f"{directory.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        self.create_text(f"{staging_dir}/{filename}", text)
        self._fs.rename(self._path(staging_dir), self._path(directory))

    def _create(self, path: str, content: bytes) -> None:
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    @contextmanager
    def own_folder(self, path: str) -> Iterator[ScopedFolder]:
        """Create a directory and delete it on exit unless `keep` is set. Fails if the path exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        scoped_folder = ScopedFolder()
        try:
            yield scoped_folder
        finally:
            if not scoped_folder.keep:
                self._fs.delete(self._path(path), True)

    def write_options(self) -> dict[str, str]:
        """Return Spark writer options for this file system.

        On local disk, Hadoop writes a checksum file per data file, each costing an extra `chmod`
        process. Parquet pages have their own checksums, so these files are disabled.
        """
        if not self.is_local:
            return {}
        return {
            "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "fs.file.impl.disable.cache": "true",
        }
