"""Catching up after an outage: the digests of all missed days, before anything is purged."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import enrich, state
from ..session import RunParams
from ..sources import files
from ..sources.schemas import OUTBOX
from ..sources.tables import read_state, stored, write_state
from . import digest


def _read_outboxes(postings: DataFrame, root: str) -> DataFrame:
    schema = T.StructType([*OUTBOX.fields, T.StructField("run_id", T.DateType())])
    reader = postings.sparkSession
    rows = reader.read.schema(schema).parquet(root) if files.exists(reader, root) else reader.createDataFrame([], schema)
    return rows.select(F.col("run_id").alias("day"), *OUTBOX.names)


def catch_up_digests(postings: DataFrame, attempts: DataFrame, receipts: DataFrame, roles: Column, params: RunParams, root: str) -> DataFrame:
    """Publish every day up to ``params.as_of`` whose postings still wait; the messages of all days.

    Verdicts and summaries of one posting never depend on another's, so those of
    all days are applied in one pass, each posting on its own publication day.
    Then every day gets its outbox, oldest first.  What is complete under
    ``root`` is kept: a restart goes on with the first day that has no outbox.
    The purge comes last and spares postings that were just given a message.
    """
    spark, store, outboxes = postings.sparkSession, f"{root}/store", f"{root}/outbox"
    published, purged = f"{store}/v{1:08d}", f"{store}/v{2:08d}"
    if not files.is_complete(spark, published):
        own_day = replace(params, as_of=F.when(F.col("published_at") <= F.lit(params.as_of), F.col("published_at")))
        resolved = stored(enrich.resolve_attempts(attempts), "resolved_attempts")
        judged = digest.judge(state.mark_sent(postings, receipts), resolved, roles, own_day, f"{root}/run")
        write_state(digest.summarise(judged, resolved, own_day, f"{root}/run"), store, version=1)
    rows = read_state(spark, published)
    days = rows.where(F.col("published_at") <= F.lit(params.as_of)).select("published_at").distinct().orderBy("published_at")
    for (day,) in days.collect():
        if not files.is_complete(spark, f"{outboxes}/run_id={day}"):
            digest.publish(rows, replace(params, as_of=day, run_id=str(day)), outboxes)
    messages = _read_outboxes(postings, outboxes)
    if not files.is_complete(spark, purged):
        offered = messages.select("id", F.lit(True).alias("offered"))
        stays = F.col("offered") | (state.keeps_relevant() & state.keeps_fresh(params.as_of))
        write_state(rows.join(offered, "id", "left").where(stays), store, version=2)
    return messages
