"""Tables that a long-running job replaces again and again in its work folder.

Every version is written to a folder of its own, named by its number, so a
repeated step overwrites only what it had begun and readers always find a
complete table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def as_stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The source watches folders; a single ``.parquet`` file is turned into a
    glob matching exactly that file, so its folder is watched for it alone.
    """
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


class Versions:
    """The versions of one table under ``path``.

    Older versions than the last two are removed if this object wrote them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.written: list[int] = []

    def folder(self, version: int) -> str:
        return f"{self.path}/batch={version}"

    def write(self, table: DataFrame, version: int) -> None:
        new = not self._exists(self.folder(version))
        table.write.mode("overwrite").parquet(self.folder(version))
        if new:
            self.written.append(version)
        while len(self.written) > 2:
            path, files = _file_system(self.spark, self.folder(self.written.pop(0)))
            files.delete(path, True)

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.folder(version))

    def latest(self, before: int | None = None) -> int | None:
        """Number of the last complete version (of those below ``before``), if any."""
        path, files = _file_system(self.spark, self.path)
        names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
        numbers = [int(n.removeprefix("batch=")) for n in names if n.startswith("batch=")]
        complete = [n for n in numbers if (before is None or n < before) and self._exists(f"{self.folder(n)}/_SUCCESS")]
        return max(complete, default=None)

    def _exists(self, name: str) -> bool:
        path, files = _file_system(self.spark, name)
        return files.exists(path)


class Log:
    """A table that only grows, empty until the first row is added."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def read(self) -> DataFrame:
        path, files = _file_system(self.spark, self.path)
        return self.spark.read.schema(self.schema).parquet(self.path) if files.exists(path) else self.spark.createDataFrame([], self.schema)

    def append(self, rows: DataFrame) -> None:
        """Add ``rows`` as one file, so that all of them are there or none."""
        rows.coalesce(1).write.mode("append").parquet(self.path)
