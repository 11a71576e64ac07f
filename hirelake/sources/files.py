"""File-system helpers over Hadoop's FileSystem API, so paths may be local, HDFS or object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of every entry directly inside a folder."""
    fs, p = _fs(spark, path)
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def is_complete(spark: SparkSession, path: str) -> bool:
    """A folder written by a committed Spark job holds a _SUCCESS marker."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode("utf-8")
    finally:
        stream.close()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths that match a pattern; none if the folder does not exist."""
    fs, p = _fs(spark, pattern)
    return [s.getPath().toString() for s in fs.globStatus(p) or []]


def signature(spark: SparkSession, path: str) -> tuple[int, int]:
    """(modification time, length) of a path, which changes whenever it is rewritten."""
    fs, p = _fs(spark, path)
    status = fs.getFileStatus(p)
    return int(status.getModificationTime()), int(status.getLen())
