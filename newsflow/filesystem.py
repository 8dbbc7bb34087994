"""File system operations not covered by Spark's readers and writers, for any Hadoop-compatible URI."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the Hadoop ``FileSystem`` for its URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the fully qualified URI, in the format Spark uses to report file paths under it."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or the total size of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def children(self, pattern: str = "*") -> list[str]:
        """List the names of direct children matching a glob pattern. Empty if the directory doesn't exist."""
        statuses = self._fs.globStatus(self._path.suffix(f"/{pattern}")) or []
        return [status.getPath().getName() for status in statuses]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)
