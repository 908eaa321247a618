"""Path operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._system.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the listing as one string; a JVM call per entry takes seconds for large folders.
        entries = self._system.listStatus(self._path)
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            entries
        )
        listing = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return [name[:-1] for name in listing.split(f"{self.uri()}/")[1:]]

    def create(self) -> None:
        """Create this folder and its parents if they do not exist."""
        if not self._system.mkdirs(self._path):
            raise OSError(f"cannot create {self.path}")


class StagingFolder(Location):
    """A new, uniquely named folder inside ``parent``, hidden from Spark by its leading underscore.

    This library never moves or deletes anything other than staging folders.
    """

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent.path}/_staging-{uuid.uuid4().hex}")
        self._whereabouts = self._path

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the staged Parquet data so the writer can validate it before committing."""
        reader = self.spark.read.schema(schema)
        if not self.size():
            return reader.parquet()
        return reader.option("basePath", self.path).parquet(f"{self.path}/*")

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Rename the staged files, replacing the suffix that Spark's writer gave them."""
        for name in self.children():
            source = self / name
            target = self / (name.removesuffix(old_suffix) + new_suffix)
            if name.endswith(old_suffix) and not self._system.rename(
                source._path, target._path
            ):
                raise OSError(f"cannot rename {source.path} to {target.path}")

    def promote(self, target: Location) -> bool:
        """Atomically rename to ``target``. If it exists, leave the data staged and return False."""
        if target.exists():
            return False
        if not self._system.rename(self._path, target._path):
            if target.exists():
                return False
            raise OSError(f"cannot rename {self.path} to {target.path}")
        # If a concurrent writer created the target first, the rename nested this folder inside it.
        nested = target / self.name
        if not nested.exists():
            self._whereabouts = target._path
            return True
        if not self._system.rename(nested._path, self._path):
            raise OSError(f"cannot rename {nested.path} to {self.path}")
        return False

    def discard(self) -> None:
        """Delete this folder recursively. If promoted, first move it back to its staging path."""
        if self._whereabouts is not self._path:
            self._system.rename(self._whereabouts, self._path)
        self._system.delete(self._path, True)
