"""Small text file I/O and folder listings on any file system accessible to the Spark session."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Spark's readers ignore files and folders whose names start with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")


def file_sizes(spark: SparkSession, uris: Iterable[str]) -> Iterator[int]:
    """Yield each file's size in bytes, given URIs as returned by ``DataFrame.inputFiles``."""
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    for path in map(path_class, map(unquote, uris)):
        yield path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()


class Folder:
    """A folder or bucket prefix, accessed through the Hadoop FileSystem API with the session's credentials.

    All paths and patterns are relative to ``root``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path_class(root).getFileSystem(hadoop_conf)

    @property
    def depth(self) -> int:
        """The number of ``/``-separated segments in the folder's fully qualified path, as Spark formats it."""
        qualified = self._files.makeQualified(self._path(""))
        return qualified.toString().rstrip("/").count("/") + 1

    def address(self, path: str) -> str:
        """Return the full path to pass to Spark's readers and writers."""
        return f"{self.root}/{path}"

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, in sorted order."""
        return [self._relative(status, pattern) for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last matching path, or None, without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return (
            self._relative(statuses[len(statuses) - 1], pattern) if statuses else None
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._files.exists(self._path(path))

    def names(self) -> list[str]:
        """List the non-hidden files and folders directly under the root, including empty ones."""
        return sorted(name for name, _ in self._visible(self._path("")))

    def versions(self, path: str) -> list[str]:
        """Return the name and version identifier of each file at or below the path, using only metadata.

        The identifier is the store's ETag where available, and otherwise the size and modification time.
        """
        has_etag = self._hadoop.EtagSource._java_lang_class.isInstance
        file_versions = []
        pending_paths = [self._path(path)]
        while pending_paths:
            for name, status in self._visible(pending_paths.pop()):
                if status.isDirectory():
                    pending_paths.append(status.getPath())
                elif has_etag(status) and status.getEtag():
                    file_versions.append(f"{name} {status.getEtag()}")
                else:
                    file_versions.append(
                        f"{name} {status.getLen()} {status.getModificationTime()}"
                    )
        return sorted(file_versions)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def create_text(self, path: str, text: str) -> bool:
        """Create a text file atomically. Return False if the path already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(bytearray(text, "utf-8"))
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )

    def _path(self, path: str):
        return self._path_class(self.address(path))

    def _visible(self, path) -> Iterator[tuple]:
        entries = (
            (status.getPath().getName(), status)
            for status in self._files.listStatus(path)
        )
        return (
            (name, status)
            for name, status in entries
            if not name.startswith(_HIDDEN_PREFIXES)
        )

    def _glob(self, pattern: str):
        return self._files.globStatus(self._path(pattern)) or []

    @staticmethod
    def _relative(status, pattern: str) -> str:
        depth = pattern.count("/") + 1
        return "/".join(status.getPath().toString().split("/")[-depth:])
