"""Directory operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem, so they work on any location Spark can write to.
"""

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._to_path(self.path)).toUri().toASCIIString()

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths of the entries that match ``pattern``."""
        matches = self._fs.globStatus(self._child(pattern)) or []
        return [status.getPath().toString() for status in matches]

    def has(self, name: str) -> bool:
        """Return whether an entry called ``name`` exists."""
        return self._fs.exists(self._child(name))

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._fs.create(self._child(name), False).close()

    def make(self, name: str, temporary: bool = False) -> str:
        """Create a new subdirectory and return its path.

        If ``temporary``, it is deleted when Spark exits.
        """
        child_path = self._child(name)
        if self._fs.exists(child_path) or not self._fs.mkdirs(child_path):
            raise FileExistsError(f"cannot create a new folder at {self.path}/{name}")
        self._made.add(name)
        if temporary:
            self._fs.deleteOnExit(child_path)
        return f"{self.path}/{name}"

    def move(self, source_dir: str, name: str, target_dir: str) -> None:
        """Move entry ``name`` between two subdirectories created by this instance."""
        if not self._fs.rename(
            self._own(source_dir, name), self._own(target_dir, name)
        ):
            raise OSError(
                f"cannot move {self.path}/{source_dir}/{name} to {target_dir}"
            )

    def discard(self, subdir: str, name: str) -> None:
        """Delete entry ``name`` from a subdirectory created by this instance."""
        self._fs.delete(self._own(subdir, name), True)

    def remove(self, subdir: str) -> None:
        """Delete a subdirectory created by this instance."""
        self._fs.cancelDeleteOnExit(self._own(subdir, ""))
        self.discard(subdir, "")

    def _own(self, subdir: str, name: str):
        if subdir not in self._made:
            raise PermissionError(f"{self.path}/{subdir} was not created by this run")
        return self._child(f"{subdir}/{name}")
