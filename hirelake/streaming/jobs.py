"""Checkpointed streams over captured pages, model attempts and delivery receipts.

Every stream runs with a checkpoint, so a restart resumes after the last
committed micro-batch.  Sinks are either Spark's file sink (exactly-once by its
own log) or a store state folder per batch, numbered by batch id: a replayed
batch finds its own committed folder and does nothing, and an uncommitted one
is simply rewritten.  The store itself is the only business state.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from dataclasses import replace

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions import replies as R
from ..operators import enrich, links, state
from ..plans import digest
from ..plans.ingest import classified_candidates, insert, split_candidates
from ..session import RunParams
from ..sources import files
from ..sources.schemas import DELIVERY_RECEIPTS, DETAIL_PAGES, MODEL_ATTEMPTS, SEARCH_PAGES
from ..sources.tables import of_days, read_state, store_versions, table_path, take_over_state, write_state

WATERMARK = "30 days"


FILES_PER_BATCH_CONF = "hirelake.stream.files_per_batch"


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Stream the files of the table ``<name>.parquet`` in ``folder``, be it one file or a folder of parts.

    ``hirelake.stream.files_per_batch`` (default 1000) sets how many files one micro-batch takes.
    """
    path = table_path(folder, name.removesuffix(".parquet"))
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", spark.conf.get(FILES_PER_BATCH_CONF, "1000"))
    if files.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rpartition("/")[2]).parquet(folder)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (the batch-like trigger)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- new links


def new_links_stream(pages: DataFrame, postings: DataFrame) -> DataFrame:
    """Unknown canonical URLs from a stream of search pages, once per crawl.

    The store side is static; the per-(crawl, url) de-duplication keeps state
    only within the watermark, so it stays bounded on an endless stream.
    """
    found = links.links_of(links.page_facts(pages)).withColumn("url", links.canonical_url("href"))
    found = found.where(F.col("url").isNotNull() & (F.col("url") != ""))
    unknown = found.join(links.stored_urls(postings), "url", "left_anti")
    return (
        unknown.withWatermark("fetched_at", WATERMARK)
        .dropDuplicatesWithinWatermark(["crawl_id", "url"])
        .select("crawl_id", "url")
    )


def stream_new_links(spark: SparkSession, pages_folder: str, postings: DataFrame, out_dir: str,
                     name: str = "search_pages") -> DataFrame:
    out = new_links_stream(stream_table(spark, pages_folder, name, SEARCH_PAGES), postings)
    run_to_end(out.writeStream.format("parquet").option("path", f"{out_dir}/links"), f"{out_dir}/checkpoint")
    return spark.read.schema("crawl_id bigint, url string").parquet(f"{out_dir}/links")


# ---------------------------------------------------------------- attempts

_RESOLVED_RAW = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("posting_id", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("final_attempt", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
])
_STATE = T.StructType([T.StructField("rows", T.StringType()), T.StructField("emitted", T.BooleanType())])


def _nulls_first(item: list) -> list:
    return [(value is not None, value or "") for value in item]


def _resolve_group(key, batches: Iterator[pd.DataFrame], group_state) -> Iterator[pd.DataFrame]:
    """Keep a request's distinct attempts; emit once its final attempt is settled.

    The final attempt is settled when it is terminal and every lower attempt
    number has arrived, so out-of-order rows never change an emitted answer.
    If the watermark passes a request with a gap, it is resolved from what
    arrived, as the batch resolution would.
    """
    (request_id,) = key
    if group_state.exists:
        rows_json, emitted = group_state.get
        rows = {int(k): v for k, v in json.loads(rows_json).items()}
    else:
        rows, emitted = {}, False
    timed_out = group_state.hasTimedOut
    latest_ms = 0
    if not timed_out:
        for pdf in batches:
            for rec in pdf.itertuples(index=False):
                at = pd.Timestamp(rec.attempted_at)
                item = [at.isoformat(), rec.outcome, rec.body, rec.posting_id, rec.task]
                a = int(rec.attempt)
                if a not in rows or _nulls_first(item) < _nulls_first(rows[a]):
                    rows[a] = item
                latest_ms = max(latest_ms, int(at.value // 1_000_000))
    terminal = sorted(a for a, r in rows.items() if r[1] in enrich.TERMINAL or a >= enrich.MAX_ATTEMPTS)
    final = terminal[0] if terminal else None
    settled = final is not None and all(a in rows for a in range(1, final))
    if not emitted and final is not None and (settled or timed_out):
        r = rows[final]
        out = pd.DataFrame([{
            "request_id": request_id,
            "posting_id": min(v[3] for v in rows.values()),
            "task": min(v[4] for v in rows.values()),
            "final_attempt": final,
            "outcome": r[1],
            "body": r[2],
            "attempts": sum(1 for a in rows if a <= final),
        }]).astype({"final_attempt": "int32", "attempts": "int32"})
        emitted = True
        yield out
    if timed_out:
        group_state.remove()
        return
    group_state.update((json.dumps({str(k): v for k, v in rows.items()}), emitted))
    if latest_ms:
        group_state.setTimeoutTimestamp(max(latest_ms, group_state.getCurrentWatermarkMs() + 1))


def resolved_attempts_stream(attempts: DataFrame) -> DataFrame:
    """Final outcomes of a stream of attempt rows, one row per request, emitted once.

    Exact copies of a row are dropped within the watermark first, so a request
    logged many times still reaches its group as a handful of rows.
    """
    raw = (
        attempts.withWatermark("attempted_at", WATERMARK)
        .dropDuplicatesWithinWatermark()
        .groupBy("request_id")
        .applyInPandasWithState(_resolve_group, _RESOLVED_RAW, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )
    reply = F.when(F.col("outcome") == "ok", R.envelope_text(F.col("body"))).otherwise(F.lit(""))
    return raw.select(
        "request_id", "posting_id", "task", F.lit(True).alias("final"), "final_attempt", "outcome",
        reply.alias("reply"), "attempts",
    )


def held_attempts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Attempt rows of the requests that the stream has not emitted, read from its saved state."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    operator = operators.where("operatorName = 'applyInPandasWithState'").first().operatorId
    saved = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
    held = saved.where("NOT value.groupState.emitted").select(
        F.col("key.request_id").alias("request_id"),
        F.explode(F.from_json("value.groupState.rows", "map<string, array<string>>")).alias("attempt", "row"))
    return held.select("request_id", F.col("attempt").cast("int"), F.col("row")[0].cast("timestamp").alias("attempted_at"),
                       *(F.col("row")[i + 1].alias(c) for i, c in enumerate(("outcome", "body", "posting_id", "task"))),
                       F.lit(None).cast("int").alias("http_status"))


def stream_attempts(spark: SparkSession, folder: str, out_dir: str, name: str = "model_attempts") -> DataFrame:
    """Final outcomes of all requests whose attempts have arrived so far.

    Most come from the stream's own output.  A request with a final attempt but a
    lower one missing stays in the stream's state, since the missing row may still
    arrive and change the answer; it is resolved from there, and from the
    output once the stream emits it, so it is in the result once at any time.
    """
    out = resolved_attempts_stream(stream_table(spark, folder, name, MODEL_ATTEMPTS))
    run_to_end(out.writeStream.format("parquet").option("path", f"{out_dir}/resolved"), f"{out_dir}/checkpoint")
    emitted = spark.read.schema(out.schema).parquet(f"{out_dir}/resolved").select(*enrich.RESOLVED_COLUMNS)
    if not files.exists(spark, f"{out_dir}/checkpoint/state"):
        return emitted
    held = enrich.resolve_attempts(held_attempts(spark, f"{out_dir}/checkpoint")).where("final")
    return emitted.unionByName(held.select(*enrich.RESOLVED_COLUMNS))


# ---------------------------------------------------------------- store-updating streams


def state_before(spark: SparkSession, store_root: str, batch_id: int, initial: DataFrame) -> tuple[DataFrame, str | None]:
    """The newest committed state older than this batch's own and its path, else the starting store and None."""
    older = [p for v, p in store_versions(spark, store_root) if v <= batch_id]
    return (read_state(spark, older[-1]), older[-1]) if older else (initial, None)


def committed(spark: SparkSession, store_root: str, batch_id: int) -> bool:
    return any(v == batch_id + 1 for v, _ in store_versions(spark, store_root))


def newest_state(spark: SparkSession, store_root: str, initial: DataFrame) -> DataFrame:
    versions = store_versions(spark, store_root)
    return read_state(spark, versions[-1][1]) if versions else initial


def stream_receipts(spark: SparkSession, folder: str, postings: DataFrame, out_dir: str,
                    name: str = "delivery_receipts") -> DataFrame:
    """Apply delivery receipts as they arrive; one store state per micro-batch."""
    store_root = f"{out_dir}/store"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if committed(spark, store_root, batch_id):
            return
        current, base = state_before(spark, store_root, batch_id, postings)
        days = state.days_delivered(current, batch) if base else None
        write_state(state.mark_sent(of_days(current, days), batch), store_root, batch_id + 1, base, days)

    receipts = stream_table(spark, folder, name, DELIVERY_RECEIPTS)
    run_to_end(receipts.writeStream.foreachBatch(apply), f"{out_dir}/checkpoint")
    return newest_state(spark, store_root, postings)


def stream_ingest_pages(spark: SparkSession, folder: str, search_pages: DataFrame, postings: DataFrame,
                        city_forms: DataFrame, out_dir: str, name: str = "detail_pages") -> DataFrame:
    """Ingest posting pages as they arrive; each micro-batch writes the next store state.

    New URLs are judged against the state the previous batch left, so a URL
    inserted by an earlier batch is never inserted again; within a batch the
    earliest capture wins.  Rejected pages go to a quarantine folder per batch.
    """
    store_root = f"{out_dir}/store"
    search_pages = links.stored_facts(search_pages)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if committed(spark, store_root, batch_id):
            return
        current, base = state_before(spark, store_root, batch_id, postings)
        classified = classified_candidates(search_pages, batch, current).drop("html")
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            assembled, rejected = split_candidates(classified, city_forms)
            rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
            now = dt.datetime.now(dt.timezone.utc)
            insert(current, assembled, now, store_root, batch_id + 1, base)
        finally:
            classified.unpersist()

    pages = stream_table(spark, folder, name, DETAIL_PAGES).withWatermark("fetched_at", WATERMARK)
    run_to_end(pages.writeStream.foreachBatch(apply), f"{out_dir}/checkpoint")
    return newest_state(spark, store_root, postings)


RUNS = "run_id string, as_of date, run_ts timestamp"


def announce_run(spark: SparkSession, folder: str, params: RunParams) -> None:
    """Add a run to the folder of runs, unless it is there already."""
    path = f"{folder}/{params.as_of}_{params.run_id}.json"
    if not files.exists(spark, path):
        row = {"run_id": params.run_id, "as_of": str(params.as_of), "run_ts": params.run_ts.isoformat()}
        files.write_text(spark, path, json.dumps(row))


def run_of_batch(batch: DataFrame, params: RunParams) -> RunParams:
    """The latest run announced in a batch, else the given one."""
    latest = batch.where("run IS NOT NULL").agg(F.max(F.struct("run.run_ts", "run.as_of", "run.run_id")).alias("run")).first().run
    if latest is None:
        return params
    return replace(params, as_of=latest.as_of, run_id=latest.run_id, run_ts=latest.run_ts.astimezone(dt.timezone.utc))


def incremental_run(spark: SparkSession, folder: str, search_pages: DataFrame, postings: DataFrame,
                    attempts: DataFrame, receipts: DataFrame, city_forms: DataFrame, roles: Column,
                    params: RunParams, out_dir: str, pages_name: str = "detail_pages",
                    receipts_name: str = "delivery_receipts") -> DataFrame:
    """Ingest and publish whatever has arrived since the last run.

    One stream reads posting pages, delivery receipts and announced runs, with one
    checkpoint for all three.  So new receipts alone start a batch, and so does a
    new day, on which postings are published and purged even if nothing arrived.
    Calling it again for the same run without new files does nothing.

    Each micro-batch applies receipts, ingests its pages and runs the digest on
    the result, writing the next store state; the outbox of the run is rewritten
    by each batch from the state it leaves.  Receipts are applied from the whole
    table, not from the batch alone: a posting may be purged, receive its receipt
    late and be captured again.
    """
    store_root = f"{out_dir}/store"
    search_pages = links.stored_facts(search_pages)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if committed(spark, store_root, batch_id):
            return
        run = run_of_batch(batch, params)
        current, base = state_before(spark, store_root, batch_id, postings)
        arrived = batch.where("page IS NOT NULL").select("page.*")
        classified = classified_candidates(search_pages, arrived, current).drop("html")
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            assembled, rejected = split_candidates(classified, city_forms)
            rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
            scratch = f"{out_dir}/batches/{batch_id}"
            ingested, _ = insert(current, assembled, run.run_ts, f"{scratch}/ingested", base=base)
            result = digest.daily_digest(
                read_state(spark, ingested), attempts, receipts, roles, run,
                f"{scratch}/digest", f"{scratch}/digest_store", f"{out_dir}/outbox", base=ingested,
            )
            take_over_state(spark, result.state_path, store_root, batch_id + 1)
        finally:
            classified.unpersist()

    announce_run(spark, f"{out_dir}/runs", params)
    sources = {"page": stream_table(spark, folder, pages_name, DETAIL_PAGES),
               "receipt": stream_table(spark, folder, receipts_name, DELIVERY_RECEIPTS),
               "run": spark.readStream.schema(RUNS).json(f"{out_dir}/runs")}
    page, receipt, run = (source.select(F.struct("*").alias(name)) for name, source in sources.items())
    arrivals = page.unionByName(receipt, allowMissingColumns=True).unionByName(run, allowMissingColumns=True)
    run_to_end(arrivals.writeStream.foreachBatch(apply), f"{out_dir}/checkpoint")
    return newest_state(spark, store_root, postings)
