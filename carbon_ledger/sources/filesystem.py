"""Hadoop FileSystem helpers for operations that Spark's readers and writers lack, on any supported file system."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path qualified with its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_partition_numbers(
    spark: SparkSession, folder: str, partition_col: str
) -> list[int]:
    """Return the sorted values of the `<partition_col>=<number>` entries in `folder`, or `[]` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    name_parts = (
        entry.getPath().getName().partition("=") for entry in fs.listStatus(hadoop_path)
    )
    return sorted(
        int(value) for column, _, value in name_parts if column == partition_col
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of every input file Spark listed for `df`. The file list stays in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    file_uris = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        file_uris, getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    path_sql = "regexp_replace(url_decode(replace(value, '+', '%2B')), '^([^:/]+):///', '$1:/') AS path"
    return DataFrame(uri_dataset.toDF(), spark).selectExpr(path_sql)


def make_process_folder(spark: SparkSession, folder: str) -> str:
    """Create `folder`, mark it for deletion on process exit and return it. An existing directory is left untouched."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return folder


def make_removable_folder(spark: SparkSession, folder: str) -> Callable[[], bool]:
    """Create `folder` and return a callback that deletes it. A pre-existing directory is never deleted."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    was_created = not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path)
    return lambda: was_created and fs.delete(hadoop_path, True)


@contextmanager
def temporary_path(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique path starting with `prefix`, and delete anything written there on exit."""
    path = f"{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
