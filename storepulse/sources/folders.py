"""Minimal directory operations used by the tables, for any Hadoop-compatible file system."""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession

# File creation is not atomic on the local file system: the existence check and the create are separate steps.
_claim_lock = threading.Lock()


class Folder:
    """A path on a Hadoop file system. Supports listing and creating entries, but not deleting them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def is_file(self) -> bool:
        return self._system.isFile(self._location)

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def claim(self) -> bool:
        """Create an empty marker file at this path, returning False if it already exists."""
        with _claim_lock:
            return self._system.createNewFile(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        # Format the paths as "{folder/a,folder/b}" inside the JVM to keep the number of Py4J calls constant.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._location)
        )
        if not len(paths):
            return []
        listing = "," + apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        return sorted(listing.split(f",{paths[0].getParent().toString()}/")[1:])

    def stamp(self) -> str:
        """Return a short fingerprint that changes when files under this path are added or rewritten."""
        summary = self._system.getContentSummary(self._location)
        modification_time = self._system.getFileStatus(
            self._location
        ).getModificationTime()
        return f"{summary.getFileCount()}:{summary.getLength()}:{modification_time}"

    def publish_as(self, target: Folder) -> None:
        """Atomically rename a fully written folder to ``target``. An existing ``target`` is never overwritten."""
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(
                f"could not publish {target.path}; is another job writing to the same table?"
            )
