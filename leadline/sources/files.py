"""Utilities for small text files and directories on any Hadoop file system configured for Spark."""

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SharedPath:
    """A path accessed through the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        return (
            [
                status.getPath().getName()
                for status in self._system.listStatus(self._path)
            ]
            if self.exists()
            else []
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def move_to(self, target: "SharedPath") -> None:
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}")

    def make_folder(self) -> None:
        try:
            created = self._system.mkdirs(self._path)
        except Py4JJavaError as error:
            raise OSError(
                f"Cannot create {self}: {error.java_exception.getMessage()}"
            ) from None
        if not created:
            raise OSError(f"Cannot create {self}")

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subdirectory without creating it."""
        return OwnFolder(self, prefix)

    @contextmanager
    def temporary_folder(self) -> Iterator["SharedPath"]:
        """Create a temporary subdirectory and delete it recursively on exit."""
        temp_dir = self.new_folder("temporary")
        temp_dir.path.make_folder()
        try:
            yield temp_dir.path
        finally:
            temp_dir.remove()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically so that readers never see a partial write. It must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            self._system.delete(temp_path, False)
            raise FileExistsError(str(self))


class OwnFolder:
    """A randomly named directory owned by this run. These are the only directories that are ever deleted."""

    def __init__(self, parent: SharedPath, prefix: str):
        self.path = parent / f"{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        self.path._system.delete(self.path._path, True)
