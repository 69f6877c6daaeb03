"""File system helpers for storage shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Cap the micro-batch size so that a failure while processing a backlog loses at most one batch of work.
MAX_BATCH_BYTES = 256 << 30

# By default a file stream silently skips files over a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system available to the session."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def fresh(self, prefix: str) -> "OwnFolder":
        """Return a unique child path with the given prefix."""
        return OwnFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def absolute(self) -> "Folder":
        file_system, path = self._resolve()
        return Folder(self.spark, file_system.makeQualified(path).toString())

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def file_bytes(self) -> int:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).getLen()

    def names(self) -> Iterator[str]:
        """Yield the names of direct children, excluding hidden entries that Spark's readers skip."""
        file_system, path = self._resolve()
        if file_system.exists(path):
            entries = file_system.listStatusIterator(path)
            while entries.hasNext():
                if not (name := entries.next().getPath().getName()).startswith(
                    ("_", ".")
                ):
                    yield name

    def names_holding(self, entry: str) -> list[str]:
        """Return the names of non-hidden subdirectories that contain `entry`."""
        file_system, pattern = (self / "[^_.]*" / entry)._resolve()
        return [
            match.getPath().getParent().getName()
            for match in file_system.globStatus(pattern) or ()
        ]

    def create(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def move_to(self, target: "Folder") -> None:
        file_system, path = self._resolve()
        if not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a temporary hidden subdirectory for staging files before publishing them atomically."""
        staging_dir = self.fresh("_staging")
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    def read_text(self) -> str:
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as file:
            return bytes(file.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small file atomically, so that readers never see partial content."""
        file_system, path = self._resolve()
        if path.toUri().getScheme() in (None, "file"):
            # Skip the checksum file, which cannot be updated atomically with the data file.
            file_system = file_system.getRawFileSystem()
        temp_path = path.suffix(f".{uuid.uuid4().hex}")
        with closing(file_system.create(temp_path, False)) as file:
            file.write(text.encode())
        if not file_system.rename(temp_path, path):
            rename_enum = self._hadoop("Options$Rename")
            options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop("FileContext").getFileContext(
                path.toUri(), file_system.getConf()
            )
            context.rename(temp_path, path, options)

    def _resolve(self):
        path = self._hadoop("Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _hadoop(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")


class OwnFolder(Folder):
    """A directory whose path was generated by this run. Only these directories can be deleted."""

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)
