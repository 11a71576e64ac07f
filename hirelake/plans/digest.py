"""Daily digest: judge, summarise and publish today's postings, then purge.

Steps run in order, each on the state the previous one left:

1. apply delivery receipts (a delivered posting is never selected again);
2. judge today's unjudged postings from the logged relevance replies;
3. summarise today's relevant postings from the logged summary replies;
4. render the ready postings into this run's outbox;
5. purge irrelevant and unjudged rows, then unsent rows processed before today.

Request, reply, verdict and summary tables are written to the run folder and
read back, so later stages never recompute them; the next store state goes to
a new store folder.  Running the digest on its own output changes nothing.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import enrich, render, state
from ..session import RunParams
from ..sources import exports, files
from ..sources.tables import of_days, read_state, write_state


@dataclass
class DigestResult:
    state: DataFrame
    state_path: str
    outbox: DataFrame
    counts: dict[str, int]


def _materialise(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def judge(postings: DataFrame, resolved: DataFrame, roles: Column, params: RunParams, run_dir: str) -> DataFrame:
    """The state with today's unjudged postings judged; writes requests, replies and verdicts."""
    pending = state.pending_relevance(postings, params.as_of)
    enrich.relevance_requests(pending, roles).write.mode("overwrite").parquet(f"{run_dir}/relevance_requests")
    replies = _materialise(enrich.latest_replies(resolved, "relevance"), f"{run_dir}/relevance_replies")
    verdicts = _materialise(enrich.relevance_verdicts(pending, replies), f"{run_dir}/relevance_verdicts")
    return state.apply_verdicts(postings, verdicts)


def summarise(postings: DataFrame, resolved: DataFrame, params: RunParams, run_dir: str) -> DataFrame:
    """The state with today's pending summaries filled; writes requests, replies and summaries."""
    pending = state.pending_summary(postings, params.as_of)
    enrich.summary_requests(pending).write.mode("overwrite").parquet(f"{run_dir}/summary_requests")
    replies = _materialise(enrich.latest_replies(resolved, "summary"), f"{run_dir}/summary_replies")
    summaries = _materialise(enrich.parse_summaries(pending, replies), f"{run_dir}/summaries")
    return state.apply_summaries(postings, summaries)


def publish(postings: DataFrame, params: RunParams, outbox_root: str) -> DataFrame:
    """Write this run's outbox from the ready postings and read it back."""
    ready = state.ready_to_publish(postings, params.as_of)
    exports.write_outbox(render.outbox_rows(ready, params.chat_id), outbox_root, params.run_id)
    return exports.read_outbox(postings.sparkSession, outbox_root, params.run_id)


def _write_purged(rows: DataFrame, params: RunParams, store_root: str, base: str | None = None,
                  days: list | None = None) -> tuple[str, dict[str, int]]:
    """Write the rows that both purges leave; the state's path and how many rows each purge removed."""
    relevant = state.keeps_relevant()
    tally = rows.agg(F.count_if(~relevant).alias("purged_irrelevant"),
                     F.count_if(relevant & ~state.keeps_fresh(params.as_of)).alias("purged_stale")).first().asDict()
    return write_state(state.purge_store(rows, params.as_of), store_root, base=base, days=days), tally


def daily_digest(postings: DataFrame, attempts: DataFrame, receipts: DataFrame, roles: Column,
                 params: RunParams, run_dir: str, store_root: str, outbox_root: str, base: str | None = None) -> DigestResult:
    """Run the five steps and write the purged store once.

    With ``base``, the path of the state that ``postings`` was read from, only the
    days that change are written.  Counts come from the small tables each step
    writes (verdicts, summaries, outbox) and one aggregate over those days.
    """
    spark: SparkSession = postings.sparkSession
    resolved = _materialise(enrich.resolve_attempts(attempts), f"{run_dir}/resolved_attempts")

    with_receipts = state.mark_sent(postings, receipts)
    judged = judge(with_receipts, resolved, roles, params, run_dir)
    summarised = summarise(judged, resolved, params, run_dir)
    outbox = publish(summarised, params, outbox_root)

    days = state.days_of_digest(postings, receipts, params.as_of) if base else None
    path, purged = _write_purged(of_days(summarised, days), params, store_root, base, days)
    counts = {
        "to_judge": spark.read.parquet(f"{run_dir}/relevance_verdicts").count(),
        "to_summarise": spark.read.parquet(f"{run_dir}/summaries").count(),
        "to_publish": outbox.count(),
        **purged,
    }
    out = read_state(spark, path)
    files.write_text(spark, f"{path}/_counts.json", json.dumps(counts))
    return DigestResult(out, path, outbox, counts)


def purge(postings: DataFrame, params: RunParams, store_root: str) -> tuple[DataFrame, dict[str, int]]:
    """Purge the store and write its next state; counts rows removed by each rule."""
    spark = postings.sparkSession
    path, counts = _write_purged(postings, params, store_root)
    files.write_text(spark, f"{path}/_counts.json", json.dumps(counts))
    return read_state(spark, path), counts
