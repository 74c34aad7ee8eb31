"""File-system checks on the session's Hadoop file system (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything has been written at ``path``."""
    hpath, fs = _file_system(spark, path)
    return fs.exists(hpath)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (none if it is absent)."""
    hpath, fs = _file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def partition_values(spark: SparkSession, path: str, column: str, complete: bool = False) -> list[int]:
    """Integer values of ``column=N`` folders under ``path``, ascending.

    With ``complete``, only folders holding a ``_SUCCESS`` marker count.
    """
    prefix = f"{column}="
    values = []
    for name in child_names(spark, path):
        if name.startswith(prefix):
            if complete and not path_exists(spark, f"{path}/{name}/_SUCCESS"):
                continue
            values.append(int(name[len(prefix):]))
    return sorted(values)
