"""Reading tables with declared schemas, and the versioned posting store.

A store is a folder with one ``vNNNNNNNN`` folder per state.  A state names the
folders that hold the rows of each publication day; the next one takes over
those of unchanged days, so a small update writes the days that it changes and no
others.  Nothing is ever overwritten: a state counts once its folder is
complete, and until then the one before it is the newest.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_path
from . import files
from .schemas import POSTINGS, TABLES


class SchemaMismatch(ValueError):
    """The files at a path do not carry the declared columns and types."""


class IncompleteStore(RuntimeError):
    """A store exists, but no state in it was written to the end."""


def table_path(folder: str, name: str) -> str:
    """Path of a named table inside a folder of tables (``<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _comparable(schema: T.StructType) -> list[tuple[str, str]]:
    out = []
    for f in schema.fields:
        kind = f.dataType
        if isinstance(kind, T.TimestampNTZType):
            kind = T.TimestampType()
        out.append((f.name, kind.simpleString()))
    return out


_CHECKED: set[tuple] = set()


def check_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail unless the files' own schema (partition columns included) has exactly the declared columns and types.

    A path that passed is not read again until it changes.
    """
    key = (path, schema.simpleString(), files.signature(spark, path))
    if key in _CHECKED:
        return
    found = spark.read.parquet(path).schema
    if sorted(_comparable(found)) != sorted(_comparable(schema)):
        raise SchemaMismatch(f"{path}: expected {schema.simpleString()}, found {found.simpleString()}")
    _CHECKED.add(key)


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema after checking the files match it."""
    check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named table from a folder of tables, with its declared schema."""
    return read_declared(spark, table_path(folder, name), TABLES[name])


def replaced_version(spark: SparkSession, folder: str, *names: str) -> str:
    """Changes when one of the named tables is a single file and was replaced.

    Tables kept as folders grow by new files, which is no replacement.
    """
    paths = [table_path(folder, name) for name in names]
    return str([files.signature(spark, path) for path in paths if not files.is_dir(spark, path)])


SCAN_PARTITIONS_CONF = "hirelake.scan.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan before heavy per-row work to the number ``hirelake.scan.partitions`` names.

    Unset, as it should be for large tables, a scan keeps the splits its files
    give.  It helps tables stored as a single row group, which scan as one task.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions and not df.isStreaming else df


def after_spread(condition: Column) -> Column:
    """The condition in a form that Spark does not evaluate before a ``spread``, on the few tasks of the scan."""
    return F.when(F.spark_partition_id() >= 0, condition)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a new folder of the warehouse and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- posting store

_VERSION = re.compile(r"^v(\d{8})$")


def store_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(version, path) of every complete state folder of a store, oldest first."""
    if not files.is_dir(spark, root):
        return []
    out = []
    for name, is_dir in files.list_names(spark, root):
        m = _VERSION.match(name)
        if is_dir and m:
            path = f"{root.rstrip('/')}/{name}"
            if files.is_complete(spark, path):
                out.append((int(m.group(1)), path))
    return sorted(out)


def scan_postings(spark: SparkSession, path: str) -> DataFrame:
    """Read the posting store with its declared 22-column schema.

    ``path`` is either a Parquet table or a store kept as one ``vNNNNNNNN``
    folder per run, in which case the newest complete folder is read.  A store
    that does not exist yet reads as empty; one that exists but cannot be read,
    or whose schema differs, raises.
    """
    if not files.exists(spark, path):
        return spark.createDataFrame([], POSTINGS)
    if files.is_dir(spark, path):
        names = files.list_names(spark, path)
        if any(_VERSION.match(n) for n, d in names if d):
            versions = store_versions(spark, path)
            if not versions:
                raise IncompleteStore(f"{path}: none of the store's state folders is complete")
            return read_state(spark, versions[-1][1])
    return read_declared(spark, path, POSTINGS)


def next_version_path(spark: SparkSession, root: str) -> str:
    """Folder for the next state of a store: one past the highest existing version."""
    existing = []
    if files.is_dir(spark, root):
        existing = [int(m.group(1)) for n, d in files.list_names(spark, root) if d and (m := _VERSION.match(n))]
    return f"{root.rstrip('/')}/v{(max(existing) + 1 if existing else 1):08d}"


STATE_PARTITION = "published_at"
DAYS_FILE = "_days.json"


def of_days(df: DataFrame, days: list[dt.date | None] | None) -> DataFrame:
    """The rows of the given publication days, None standing for undated ones; all rows without a list."""
    if days is None:
        return df
    day = F.col(STATE_PARTITION)
    return df.where(F.coalesce(day.isin([d for d in days if d]), F.lit(None in days)))


def _state_days(spark: SparkSession, path: str) -> dict:
    return json.loads(files.read_text(spark, f"{path}/{DAYS_FILE}"))


def _day_folder(day: dt.date | None) -> str:
    return f"{STATE_PARTITION}={day or '__HIVE_DEFAULT_PARTITION__'}"


def _new_state_path(spark: SparkSession, root: str, version: int | None) -> str:
    return f"{root.rstrip('/')}/v{version:08d}" if version is not None else next_version_path(spark, root)


def _commit(spark: SparkSession, path: str, data: str, days: dict[str, list[str]]) -> str:
    files.write_text(spark, f"{path}/{DAYS_FILE}", json.dumps({"data": data, "days": days}))
    files.write_text(spark, f"{path}/_SUCCESS", "")
    return path


def _write_rows(df: DataFrame, data: str) -> dict[str, list[str]]:
    """Write rows to new folders under ``data``, by day; the folder of each day.

    Rows are gathered by day first (large days split), so the number of files
    follows the data, not tasks times days.
    """
    spark, write_id = df.sparkSession, uuid.uuid4().hex[:12]
    rows = df.select(*POSTINGS.names).hint("rebalance", STATE_PARTITION).withColumn("write_id", F.lit(write_id))
    rows.write.mode("append").partitionBy(STATE_PARTITION, "write_id").parquet(data)
    folders = files.glob(spark, f"{data}/{STATE_PARTITION}=*/write_id={write_id}")
    return {folder.split("/")[-2]: ["/".join(folder.split("/")[-2:])] for folder in folders}


def write_state(df: DataFrame, root: str, version: int | None = None, base: str | None = None,
                days: list[dt.date | None] | None = None) -> str:
    """Write the next state of a posting store and return its path.

    Without ``base``, ``df`` is the whole state.  With the path of the state that
    it changes, ``df`` holds all rows of the given ``days`` and the other days are
    taken over as they are.  ``version`` fixes the state's number, so that a
    replayed micro-batch finds its own earlier state.
    """
    spark = df.sparkSession
    path = _new_state_path(spark, root, version)
    if base is None:
        data = f"{root.rstrip('/')}/days"
        return _commit(spark, path, data, _write_rows(df, data))
    before = _state_days(spark, base)
    changed = {_day_folder(day) for day in days}
    kept = {day: folders for day, folders in before["days"].items() if day not in changed}
    return _commit(spark, path, before["data"], kept | (_write_rows(df, before["data"]) if days else {}))


def add_rows(rows: DataFrame, root: str, base: str, version: int | None = None) -> str:
    """Write the state that has the given rows besides those of ``base``; only the new rows are written."""
    spark = rows.sparkSession
    before = _state_days(spark, base)
    days = defaultdict(list, before["days"])
    for day, folders in _write_rows(rows, before["data"]).items():
        days[day] = days[day] + folders
    return _commit(spark, _new_state_path(spark, root, version), before["data"], days)


def add_states(rows: DataFrame, root: str, base: str, versions: Iterable[int]) -> Iterator[tuple[int, str]]:
    """Write states that follow ``base`` one by one; each has the rows whose ``run`` is its version besides those of the state before.

    All rows are written by one job, to folders of their own for each run.  The
    states are then completed in order, each when the next (version, path) is asked for.
    """
    spark, write_id = rows.sparkSession, uuid.uuid4().hex[:12]
    before = _state_days(spark, base)
    data, days = before["data"], before["days"]
    spread_rows = rows.select(*POSTINGS.names, "run").hint("rebalance", "run", STATE_PARTITION)
    named = spread_rows.withColumn("write_id", F.concat(F.lit(f"{write_id}-"), F.col("run").cast("string"))).drop("run")
    named.write.mode("append").partitionBy(STATE_PARTITION, "write_id").parquet(data)
    added = defaultdict(list)
    for folder in files.glob(spark, f"{data}/{STATE_PARTITION}=*/write_id={write_id}-*"):
        added[int(folder.rsplit("-", 1)[1])].append(folder.split("/")[-2:])
    for version in versions:
        days = dict(days)
        for day, folder in added[version]:
            days[day] = [*days.get(day, []), f"{day}/{folder}"]
        yield version, _commit(spark, _new_state_path(spark, root, version), data, days)


def take_over_state(spark: SparkSession, path: str, root: str, version: int) -> str:
    """Make a state of another store the given state of this one, without writing rows."""
    state = _state_days(spark, path)
    return _commit(spark, _new_state_path(spark, root, version), state["data"], state["days"])


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a state, as one scan that reads only the days asked for."""
    state = _state_days(spark, path)
    folders = [f"{state['data']}/{folder}" for day in state["days"].values() for folder in day]
    if not folders:
        return spark.createDataFrame([], POSTINGS)
    return spark.read.schema(POSTINGS).option("basePath", state["data"]).parquet(*folders).select(*POSTINGS.names)
