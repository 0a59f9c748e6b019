"""Directory and marker file operations on any Hadoop-compatible file system."""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


@dataclass(frozen=True)
class Location:
    """A path on a Hadoop file system. ``location / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )

    def uri(self) -> str:
        """Return the fully qualified URI, so that equivalent paths compare equal."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def folders(self) -> list[str]:
        """List subdirectory names, excluding the hidden ones that Spark also ignores."""
        file_system, path = self._resolve()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        names = [entry.getPath().getName() for entry in entries if entry.isDirectory()]
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def count(self, pattern: str) -> int:
        """Count the paths under this directory that match a glob pattern."""
        escaped_dir = Location(self.spark, re.sub(r"([][*?{}\\])", r"\\\1", self.path))
        file_system, glob_path = (escaped_dir / pattern)._resolve()
        return len(file_system.globStatus(glob_path))

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each data file in this directory (non-recursive)."""
        file_system, path = self._resolve()
        files = [entry for entry in file_system.listStatus(path) if entry.isFile()]
        sizes = {entry.getPath().getName(): entry.getLen() for entry in files}
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith(_HIDDEN_PREFIXES)
        }

    def remove_at_exit(self) -> None:
        """Mark this directory, just created by the caller, for deletion when Spark's JVM exits."""
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)

    def move_into(self, target_dir: "Location") -> None:
        """Move this file or directory into ``target_dir``. Fails if the name exists there."""
        file_system, path = self._resolve()
        _, target_path = (target_dir / path.getName())._resolve()
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise OSError(f"{self.path} could not be moved into {target_dir.path}")

    def read_text(self) -> str | None:
        """Return the contents of a marker file, or None if it is missing or empty."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode() or None
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write to a hidden temporary file and rename it, so a crash can't leave partial text."""
        file_system, path = self._resolve()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        temp_path = hadoop.Path(path.getParent(), f".{uuid.uuid4().hex}.open")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(path):
            # FileSystem.rename does not overwrite an existing destination.
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                file_system.getUri(), file_system.getConf()
            )
            context.rename(temp_path, path, options)
        elif not file_system.rename(temp_path, path):
            raise OSError(f"{self.path} could not be written")
