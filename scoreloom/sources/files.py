"""Small-file I/O and folder listing through the Hadoop FileSystem that Spark uses for a path."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class StorageFolder:
    """A folder on shared storage. Names passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = self._fs.makeQualified(self._hadoop_path(path)).toString()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._resolve(name))

    def size(self, name: str) -> int:
        return self._fs.getFileStatus(self._resolve(name)).getLen()

    def count(self, pattern: str) -> int:
        return len(self._fs.globStatus(self._resolve(pattern)) or [])

    def glob(self, pattern: str) -> list[str]:
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString()
            for status in self._fs.globStatus(self._resolve(pattern)) or []
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last matching name directly under the folder, or None."""
        statuses = self._fs.globStatus(self._resolve(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_bytes(self, name: str) -> bytes:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_bytes(name))

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Raise FileExistsError if the target exists."""
        temp_path = self._resolve(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._resolve(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.child(name))

    def create_json(self, name: str, value: Any) -> None:
        self.create(name, json.dumps(value, indent=1).encode())

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder that this process can safely delete."""
        return OwnFolder(self, f"{prefix}{uuid4().hex}")

    def _resolve(self, name: str):
        return self._hadoop_path(self.child(name))


class OwnFolder:
    """A uniquely named folder from `StorageFolder.new_subfolder`. The library never deletes any other folder."""

    def __init__(self, parent: StorageFolder, name: str):
        self.name = name
        self.path = parent.child(name)
        self._fs = parent._fs
        self._location = parent._resolve(name)

    def remove(self) -> None:
        self._fs.delete(self._location, True)

    def remove_when_session_ends(self) -> None:
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)
