"""File utilities built on the cluster's configured Hadoop file system."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self._spark, self._path.getParent().toString())

    def draft(self) -> SharedPath:
        """Return a unique staging path in this directory, hidden from Spark readers until it is renamed."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def absolute(self) -> SharedPath:
        """Return the fully qualified path, including its scheme."""
        return SharedPath(self._spark, self._files.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        # Fetching a single string like "{a,b}" from the JVM is much faster than fetching thousands of paths.
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        return f",{listing[1:-1]}".split(f",{self.absolute()}/")[1:]

    def numbered(self, prefix: str) -> list[int]:
        """Return the sorted values of ``N`` for all entries named ``<prefix>=N`` in this directory."""
        return sorted(
            int(match[1])
            for name in self.names()
            if (match := re.fullmatch(rf"{prefix}=(\d+)", name))
        )

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())

    def rename(self, target: SharedPath) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot rename {self} to {target}; is another job writing there?"
            )


class TemporaryFolder(SharedPath):
    """A uniquely named temporary directory created by this application. No other directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/aislewise-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
