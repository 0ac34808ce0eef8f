"""Listing, renaming and small text file I/O on the session's configured file system."""

from __future__ import annotations

import copy
import os
import re
import shutil
import uuid
from contextlib import suppress
from typing import Any, ClassVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrameWriter, SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Names are paths relative to the folder.

    PySpark has no file system API, so this class calls Hadoop's through the JVM gateway. It is the
    only class that does so.
    """

    _made_here: ClassVar[set[str]] = set()

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        sc = spark.sparkContext
        self._hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(sc._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_text = getattr(sc._jvm, "org.apache.commons.lang3.ArrayUtils").toString
        self._fs = self._at("").getFileSystem(sc._jsc.hadoopConfiguration())

    def _at(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def child(self, name: str) -> Folder:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, pattern: str = "*", depth: int = 1) -> list[str]:
        """Return the sorted relative paths that match a glob pattern `depth` levels deep."""
        statuses = self._fs.globStatus(self._at(pattern))
        # Fetch a single "{uri,uri,...}" string over the gateway instead of one object per file.
        text = "{}" if statuses is None else self._as_text(self._paths_of(statuses))
        uris = filter(None, re.split(r",(?=[\w+.-]+:/)", text[1:-1]))
        return sorted("/".join(uri.split("/")[-depth:]) for uri in uris)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self) -> None:
        self._fs.mkdirs(self._at(""))

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if the file already exists.

        If two writers race, one is guaranteed to fail on HDFS and on mounted file systems that
        support hard links. Object stores offer no such guarantee.
        """
        temp_path = self._at(f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if not self._take_name(temp_path, name):
                raise FileExistsError(f"{self.path}/{name} was written by someone else")
        finally:
            self._fs.delete(temp_path, False)

    def _take_name(self, temp_path: Any, name: str) -> bool:
        """Commit the temporary file as `name` unless it already exists. Return True on success.

        Prefer a hard link locally, where a rename would overwrite another writer's file.
        """
        target = self._at(name)
        if self._fs.getUri().getScheme() == "file":
            link, existing = (
                self._fs.pathToFile(path).toPath() for path in (target, temp_path)
            )
            with suppress(Py4JJavaError, UnsupportedOperationException):
                getattr(self.spark._jvm, "java.nio.file.Files").createLink(
                    link, existing
                )
                return True
        return not self.exists(name) and self._fs.rename(temp_path, target)

    def move(self, name: str, destination: Folder, new_name: str | None = None) -> None:
        """Move a file or subfolder into `destination`. The parent of the target path must exist."""
        if not self._fs.rename(self._at(name), destination._at(new_name or name)):
            raise OSError(
                f"could not move {name} from {self.path} to {destination.path}"
            )

    def link_into(self, destination: Folder) -> bool:
        """Recursively hard-link this folder's files into `destination`, which must not exist yet.

        Return True on success. Both folders must be on one mounted file system with hard links.
        """
        if any(
            folder._fs.getUri().getScheme() != "file" for folder in (self, destination)
        ):
            return False
        source, target = (
            self._fs.pathToFile(folder._at("")).getPath()
            for folder in (self, destination)
        )
        with suppress(shutil.Error):
            shutil.copytree(source, target, copy_function=os.link)
            return True
        return False

    def new_child(self, name: str) -> Folder:
        """Create a subfolder that this process may `discard`. Fails if it already exists."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        child = self.child(name)
        child.create()
        Folder._made_here.add(child.path)
        return child

    def new_scratch(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder with `new_child`."""
        return self.new_child(f"{prefix}-{uuid.uuid4().hex}")

    def written_anew(self, name: str, writer: DataFrameWriter) -> Folder:
        """Create or overwrite a subfolder using `writer`. This process may then `discard` it."""
        child = self.child(name)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").save(
            child.path
        )
        Folder._made_here.add(child.path)
        return child

    def discard(self, name: str = "") -> bool:
        """If this process created the folder, delete it or `name` within it. Return True if deleted."""
        if self.path not in Folder._made_here:
            return False
        if not name:
            descendants = [
                path
                for path in list(Folder._made_here)
                if path.startswith(f"{self.path}/")
            ]
            Folder._made_here.difference_update([self.path, *descendants])
        return self._fs.delete(self._at(name), True)

    def discard_at_exit(self) -> None:
        """Delete the folder on application exit, if this process created it."""
        if self.path in Folder._made_here:
            self._fs.deleteOnExit(self._at(""))
