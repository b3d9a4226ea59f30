"""Small-file operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory on storage shared by all cluster nodes. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()
        location = self._hadoop_path(str(path))
        self._fs = location.getFileSystem(self._settings)
        self._location = self._fs.makeQualified(location)
        self.path: str = self._location.toString()
        self.uri: str = self._location.toUri().toASCIIString()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def make(self, name: str = "") -> None:
        """Create a subdirectory (by default, this directory itself) if it does not exist."""
        self._fs.mkdirs(self._entry(name))

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        self._fs.deleteOnExit(self._entry(name))
        return self.child(name)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield self.child(name)
        finally:
            self._fs.delete(self._entry(name), True)

    def read(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> bool:
        """Write a file atomically without overwriting. Return False if it already exists."""
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        file_context_cls = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
        rename_option_cls = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        no_overwrite_options = self._jvm.java.lang.reflect.Array.newInstance(
            rename_option_cls._java_lang_class, 0
        )
        try:
            file_context_cls.getFileContext(
                self._location.toUri(), self._settings
            ).rename(temp_path, self._entry(name), no_overwrite_options)
        except Py4JJavaError:
            if self.has(name):
                return False
            raise
        return True

    def last_number(self, template: str, last_known: int = 0) -> int:
        """Return the last number in the file sequence ``template.format(1)``, ``(2)``, ...

        Uses exponential search to avoid listing the directory.
        """
        step = 1
        while step:
            if self.has(template.format(last_known + step)):
                last_known, step = last_known + step, step * 2
            else:
                step //= 2
        return last_known
