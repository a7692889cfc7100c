"""Directory operations on any Hadoop-compatible file system."""

from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

# Force Spark to write a `_SUCCESS` marker on completion, regardless of the cluster config.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_made_in_this_run: set[str] = set()


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_of(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def full_path(self) -> str:
        """Return the fully qualified path. The catalog would resolve a relative one differently."""
        return self._files.makeQualified(self._entry("")).toString()

    def create(self, name: str = "") -> None:
        """Create this directory, or the subdirectory `name`, if it does not exist."""
        self._files.mkdirs(self._entry(name))

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._entry(name))

    def is_complete(self, name: str) -> bool:
        """Return whether the entry has a `_SUCCESS` marker from a completed Spark write."""
        return self.exists(f"{name}/_SUCCESS")

    def is_file(self, name: str) -> bool:
        return (
            self.exists(name) and self._files.getFileStatus(self._entry(name)).isFile()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._entry(""))
        return sorted(status.getPath().getName() for status in statuses)

    def empty_files(self, pattern: str) -> list[str]:
        """Return the names of zero-byte files that match a glob pattern."""
        statuses = self._files.globStatus(self._entry(pattern)) or []
        return [
            s.getPath().getName() for s in statuses if s.getLen() == 0 and s.isFile()
        ]

    def size(self, name: str) -> int:
        """Return the total size of an entry in bytes, including nested files."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._files.create(self._entry(name), False)) as stream:
            stream.write(content)

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes())

    def is_replaceable(self, name: str) -> bool:
        """Return whether an entry is missing or was created by this process."""
        return self.child(name) in _made_in_this_run or not self.exists(name)

    def promote(self, staging_name: str, name: str) -> None:
        """Rename a completed staging entry to its final `name`, which must be replaceable."""
        self.discard([name])
        if not self._files.rename(
            self._entry(staging_name), self._path_of(self.new_child(name))
        ):
            raise OSError(f"could not rename {self.child(staging_name)} to {name}")
        _made_in_this_run.remove(self.child(staging_name))

    def new_child(self, name: str) -> str:
        """Return the path for a new entry and register it so that `discard` can delete it."""
        if self.exists(name):
            raise FileExistsError(self.child(name))
        _made_in_this_run.add(self.child(name))
        return self.child(name)

    def discard(self, names: Iterable[str]) -> list[str]:
        """Delete the entries in `names` created by this process and return the skipped paths.

        This is the only place where the library deletes anything.
        """
        skipped_paths = []
        for name in names:
            if self.child(name) in _made_in_this_run:
                self._files.delete(self._entry(name), True)
                _made_in_this_run.remove(self.child(name))
            else:
                skipped_paths.append(self.child(name))
        return skipped_paths

    def _entry(self, name: str):
        return self._path_of(self.child(name))
