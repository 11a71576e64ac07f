"""Session helpers: building a session, run parameters and the shared work folder."""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "hirelake.warehouse"


def build_session(master: str = "local[*]", app_name: str = "hirelake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.optimizer.runtime.bloomFilter.enabled", "true")
        .config("spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold", "1g")
        .config("spark.sql.optimizer.runtime.bloomFilter.maxNumItems", "40000000")
        .config("spark.sql.optimizer.runtime.bloomFilter.maxNumBits", "335544320")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none and runs in local mode, a fresh local folder is
    set, which is what tests need.  On a cluster the setting is required, since a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hirelake-ckpt-"))
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write.

    ``hirelake.warehouse`` wins when set; otherwise a folder under the
    checkpoint directory is used, so results land in shared storage.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/") + "/hirelake-warehouse"
    spark.conf.set(WAREHOUSE_CONF, root)
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the warehouse for one job's outputs."""
    tail = "/".join(p.strip("/") for p in parts if p)
    return f"{warehouse_root(spark)}/{tail}/{uuid.uuid4().hex[:12]}"


def resumable_path(spark: SparkSession, job: str, tables_dir: str, version: str = "") -> str:
    """The folder under the warehouse where a job over one set of tables finds its earlier progress.

    ``version`` tells tables apart that replaced each other at the same path.
    """
    return f"{warehouse_root(spark)}/{job}/{hashlib.sha256(f'{tables_dir} {version}'.encode()).hexdigest()[:12]}"


@dataclass(frozen=True)
class RunParams:
    """Parameters of one ingest-and-digest run.

    ``as_of`` is the day whose postings are judged, summarised and published;
    ``run_ts`` stamps inserted rows; ``mode`` picks how many search pages each
    term gets.  They are explicit so that reruns and backfills are exact.
    """

    as_of: dt.date
    run_ts: dt.datetime
    chat_id: str
    run_id: str
    mode: str = "full"

    @property
    def midnight(self) -> dt.datetime:
        return dt.datetime(self.as_of.year, self.as_of.month, self.as_of.day, tzinfo=dt.timezone.utc)


# The demonstration run the bundled queries describe: the captures end on
# 2026-02-27, which is the day being published, at the 11:00 UTC run.
DEMO_RUN = RunParams(
    as_of=dt.date(2026, 2, 27),
    run_ts=dt.datetime(2026, 2, 27, 11, 0, 0, tzinfo=dt.timezone.utc),
    chat_id="@demo_vacancies",
    run_id="r20260227",
    mode="full",
)


def run_params(spark: SparkSession) -> RunParams:
    """Run parameters from session settings ``hirelake.run.*``, else the demo run."""
    get = spark.conf.get
    as_of = get("hirelake.run.as_of", None)
    run_ts = get("hirelake.run.run_ts", None)
    return RunParams(
        as_of=dt.date.fromisoformat(as_of) if as_of else DEMO_RUN.as_of,
        run_ts=dt.datetime.fromisoformat(run_ts) if run_ts else DEMO_RUN.run_ts,
        chat_id=get("hirelake.run.chat_id", None) or DEMO_RUN.chat_id,
        run_id=get("hirelake.run.run_id", None) or DEMO_RUN.run_id,
        mode=get("hirelake.run.mode", None) or DEMO_RUN.mode,
    )
