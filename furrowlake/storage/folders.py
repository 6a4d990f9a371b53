"""Small-file I/O and renames on any Hadoop-compatible filesystem, using the Spark session's credentials."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from furrowlake.session import new_scratch_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory that may not exist yet. Name arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(path)
        self._files = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(jvm_path).toString().rstrip("/")

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def make(self) -> None:
        self._files.mkdirs(self._at(""))

    def touch(self, name: str) -> None:
        """Create an empty file if the path does not exist."""
        self._files.createNewFile(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        statuses = (
            self._files.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        return sorted(
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def remember(self, name: str, compute: Callable[[], str]) -> str:
        """Return the file's text, first creating it with the result of ``compute`` if it does not exist."""
        if not self.exists(name):
            self.create_text(name, compute())
        return self.read_text(name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raise ``FileExistsError`` if the target already exists."""
        target = self._at(new_name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._at(name), target):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}")


class ScratchFolder(Folder):
    """A uniquely named temporary directory in shared storage. The only ``Folder`` type that supports deletion."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark))

    def discard(self) -> None:
        """Recursively delete the directory and its contents."""
        self._files.delete(self._at(""), True)
