"""Reading input tables and storing intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.session import scratch_path
from hirelake.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet`` with all its columns."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a task and not the whole lineage.
    """
    path = scratch_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def join_nullsafe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join in which NULL keys match each other; the result has the keys once."""
    other = right.withColumnsRenamed({k: f"right {k}" for k in keys})
    same = [left[k].eqNullSafe(other[f"right {k}"]) for k in keys]
    return left.join(other, same, how).drop(*(f"right {k}" for k in keys))
