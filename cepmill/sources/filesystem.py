"""Basic file operations for any storage system that Spark can access."""

import re
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on a Hadoop-compatible file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it for files."""
        return self._system.makeQualified(self._at("")).toString()

    def for_tasks(self) -> FileSystem:
        """Return a serializable Arrow file system rooted at this folder, for Python tasks."""
        uri = re.sub("^s3[an]:", "s3:", quote(self.qualified(), safe=":/@"))
        fs, root = FileSystem.from_uri(uri)
        return SubTreeFileSystem(root, fs)

    def exists(self, name: str = "") -> bool:
        """Return whether a file or folder with this name exists."""
        return self._system.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return a folder's sorted entry names, or [] if it is missing. Other errors propagate."""
        if not self.exists(name):
            return []
        return sorted(
            item.getPath().getName() for item in self._system.listStatus(self._at(name))
        )

    def create(self, name: str, text: str = "") -> None:
        """Create a small text file. Fails if it already exists."""
        stream = self._system.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def claim(self, name: str, file_name: str, text: str) -> bool:
        """Try to create the folder `name` with one file, and return whether this call created it.

        The folder is renamed into place, which is atomic on HDFS and POSIX. A later writer's rename
        fails or nests inside the existing folder, so `text` must be unique to the caller.
        """
        temp_dir = f"_drafts/{uuid.uuid4().hex}"
        self.create(f"{temp_dir}/{file_name}", text)
        self._system.mkdirs(self._at(name).getParent())
        self._system.rename(self._at(temp_dir), self._at(name))
        return self.read(f"{name}/{file_name}") == text

    def read(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Move a file or folder. Fails if the destination already exists."""
        target = self._at(new_name)
        self._system.mkdirs(target.getParent())
        if self.exists(new_name) or not self._system.rename(self._at(name), target):
            raise OSError(f"cannot move {self / name} to {self / new_name}")

    def _at(self, name: str):
        return self._hadoop_path(self / name)
