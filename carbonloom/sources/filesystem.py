"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def size(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def names(self, pattern: str) -> list[str]:
        """List the names that match a glob pattern, in ascending order."""
        matches = self._fs.globStatus(self._path(pattern)) or ()
        return [match.getPath().getName() for match in matches]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name that matches a glob, without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        self.create_file(path, text.encode())

    def create_file(self, path: str, content: bytes) -> None:
        """Create a file atomically. Raises `FileExistsError` instead of overwriting."""
        temp_path = self._path(f"{path}.{uuid4().hex}.pending")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(content)
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves identically in every process."""
        return self._fs.makeQualified(self._path(path)).toString()

    def create_folder(self, path: str) -> str:
        """Ensure that a directory exists and is empty, and return its fully qualified path."""
        if self.exists(path) and len(self._fs.listStatus(self._path(path))):
            raise FileExistsError(f"{path} is not empty")
        self._fs.mkdirs(self._path(path))
        return self.qualified(path)

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Return an `OwnedFolder` with a unique path that starts with `prefix`."""
        return OwnedFolder(self, f"{prefix}-{uuid4().hex[:16]}")


class OwnedFolder:
    """A uniquely named output directory owned by this run. No other directories are deleted."""

    def __init__(self, filesystem: FileSystem, path: str) -> None:
        self._filesystem = filesystem
        self.path = path

    def join_files(self, part_names: Iterable[str], name: str) -> None:
        """Concatenate part files in this directory, in order, into a new file called `name`."""
        fs = self._filesystem
        hadoop = self._filesystem._gateway.jvm.org.apache.hadoop
        with closing(
            fs._fs.create(fs._path(f"{self.path}/{name}"), False)
        ) as out_stream:
            for part_name in part_names:
                with closing(
                    fs._fs.open(fs._path(f"{self.path}/{part_name}"))
                ) as in_stream:
                    hadoop.io.IOUtils.copyBytes(
                        in_stream, out_stream, fs._fs.getConf(), False
                    )

    def publish_file(self, name: str, target: str) -> None:
        """Atomically move a completed file from this directory to `target`, overwriting it."""
        fs = self._filesystem
        hadoop_fs = self._filesystem._gateway.jvm.org.apache.hadoop.fs
        if fs.exists(target) and not fs.is_file(target):
            raise IsADirectoryError(target)
        source = fs._path(f"{self.path}/{name}")
        target = fs._path(target)
        if fs._fs.getUri().getScheme() == "file":
            # The raw file system doesn't move the checksum file, which other tools don't need.
            if not fs._fs.getRawFileSystem().rename(source, target):
                raise OSError(f"Could not write {target}")
        else:
            options = fs._gateway.new_array(hadoop_fs.Options.Rename, 1)
            options[0] = hadoop_fs.Options.Rename.OVERWRITE
            context = hadoop_fs.FileContext.getFileContext(
                fs._fs.getUri(), fs._fs.getConf()
            )
            context.rename(source, target, options)

    def discard(self) -> None:
        self._filesystem._fs.delete(self._filesystem._path(self.path), True)
