"""Runnable jobs over a folder of tables, one function per job: ``job(spark, tables_dir)``.

``tables_dir`` holds one ``<name>.parquet`` per table (``search_pages``,
``detail_pages``, ``postings``, ``model_attempts``, ``delivery_receipts``,
``raw_exports``, ``search_terms``, ``city_forms``, ``target_roles``,
``model_requests``, ``store_states``, ``outbox_messages``).  Run parameters (the day, the run time, the chat and the run id) come from the
session settings ``hirelake.run.*`` (see :func:`hirelake.session.run_params`).
Jobs that write tables put them in a fresh folder under the warehouse
(``hirelake.warehouse``, else the checkpoint directory) and return what they
wrote, read back.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import enrich, history, links, market, metrics, render, rolling, state, trace
from ..operators.inference import ModelFactory, retry_rounds, sliced_inference
from ..functions import fields as FL
from ..functions.text import clean_text
from ..session import resumable_path, run_params, scratch_path
from ..sources import files
from ..sources.schemas import ASSEMBLED
from ..sources.tables import read_state, read_table, replaced_version, scan_postings as _scan_postings, stored, table_path, write_state
from ..streaming import jobs as streams
from . import backfill as _backfill
from . import catch_up as _catch_up
from . import digest as _digest
from . import ingest as _ingest


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _facts(spark: SparkSession, d: str) -> DataFrame:
    return links.stored_facts(_t(spark, d, "search_pages"))


# ---------------------------------------------------------------- normalisation


def clean_text_job(spark: SparkSession, d: str) -> DataFrame:
    """Title, company and description of each raw export with no-break spaces made spaces and edges stripped."""
    raw = _t(spark, d, "raw_exports")
    return raw.select("url", *[clean_text(c).alias(c) for c in ("title", "company", "description")])


def extract_cities(spark: SparkSession, d: str) -> DataFrame:
    """The city named in each raw export's publication line, capitalised, before mapping to its nominative form."""
    raw = _t(spark, d, "raw_exports")
    return raw.select("url", "publication_line", FL.city_text("publication_line").alias("city_text"))


def salary_currencies(spark: SparkSession, d: str) -> DataFrame:
    """The currency of each raw export's salary text, by fixed symbol priority."""
    raw = _t(spark, d, "raw_exports")
    return raw.select("url", "salary", FL.salary_currency("salary").alias("currency"))


def salary_ranges(spark: SparkSession, d: str) -> DataFrame:
    """Each raw export's salary as normalised range text and numeric lower and upper bounds."""
    raw = _t(spark, d, "raw_exports")
    return raw.select("url", "salary", FL.salary_parts("salary").alias("p")).select("url", "salary", "p.*")


def normalize_skills(spark: SparkSession, d: str) -> DataFrame:
    """Each raw export's comma-separated skill list stripped and re-joined with ', '."""
    raw = _t(spark, d, "raw_exports")
    return raw.select("url", "skills", FL.skills_clean("skills").alias("skills_clean"))


def normalize_schedules(spark: SparkSession, d: str) -> DataFrame:
    """Each raw export's schedule text after its label."""
    raw = _t(spark, d, "raw_exports")
    return raw.select("url", "schedule", FL.schedule_clean("schedule").alias("schedule_clean"))


def normalize_hours(spark: SparkSession, d: str) -> DataFrame:
    """Each raw export's working hours without their label."""
    raw = _t(spark, d, "raw_exports")
    return raw.select("url", "working_hours", FL.hours_clean("working_hours").alias("hours_clean"))


def normalize_formats(spark: SparkSession, d: str) -> DataFrame:
    """Each raw export's work format without its label, capitalised."""
    raw = _t(spark, d, "raw_exports")
    return raw.select("url", "work_format", FL.format_clean("work_format").alias("format_clean"))


# ---------------------------------------------------------------- selections


def pending_relevance(spark: SparkSession, d: str) -> DataFrame:
    """The day's postings still awaiting a relevance verdict."""
    return state.pending_relevance(_t(spark, d, "postings"), run_params(spark).as_of)


def pending_summary(spark: SparkSession, d: str) -> DataFrame:
    """The day's relevant postings with a summary column missing."""
    return state.pending_summary(_t(spark, d, "postings"), run_params(spark).as_of)


def ready_to_publish(spark: SparkSession, d: str) -> DataFrame:
    """The day's relevant, fully summarised postings not yet sent."""
    return state.ready_to_publish(_t(spark, d, "postings"), run_params(spark).as_of)


# ---------------------------------------------------------------- links and pages


def search_frontier(spark: SparkSession, d: str) -> DataFrame:
    """The search page URLs to crawl: every distinct term with its page numbers."""
    return links.search_frontier(_t(spark, d, "search_terms"), run_params(spark).mode)


def harvest_links(spark: SparkSession, d: str) -> DataFrame:
    """Every result-link href on the captured search pages, with its position."""
    return links.harvest_links(_t(spark, d, "search_pages"))


def pagination_cutoff(spark: SparkSession, d: str) -> DataFrame:
    """The usable search pages of each crawl and term, before the first page that stopped it."""
    return links.pagination_cutoff(_facts(spark, d))


def distinct_links(spark: SparkSession, d: str) -> DataFrame:
    """Per crawl, the distinct canonical posting links on usable search pages."""
    return links.distinct_links(_facts(spark, d))


def new_links(spark: SparkSession, d: str) -> DataFrame:
    """Per crawl, the canonical links the posting store does not hold yet."""
    return links.new_links(_facts(spark, d), _t(spark, d, "postings"))


def new_detail_pages(spark: SparkSession, d: str) -> DataFrame:
    """Captured posting pages of new links, all statuses kept, before any field is extracted."""
    return links.new_detail_pages(_facts(spark, d), _t(spark, d, "detail_pages"), _t(spark, d, "postings"))


def link_counts(spark: SparkSession, d: str) -> DataFrame:
    """Link and distinct-URL counts per page, per (crawl, term) and per crawl."""
    return links.link_counts(_facts(spark, d))


def keyword_yield(spark: SparkSession, d: str) -> DataFrame:
    """Per search term: usable pages, links, and distinct, new and term-unique URLs."""
    return links.keyword_yield(_facts(spark, d), _t(spark, d, "postings"))


def search_term_plan(spark: SparkSession, d: str) -> DataFrame:
    """Search terms ranked by the posting links that each adds to those before it."""
    return links.search_term_plan(_t(spark, d, "search_pages"))


def approx_distinct_links(spark: SparkSession, d: str) -> DataFrame:
    """Per search term: link rows and a sketch estimate of distinct canonical URLs."""
    return links.approx_distinct_links(_t(spark, d, "search_pages"))


def rolling_links(spark: SparkSession, d: str) -> DataFrame:
    """Per crawl, an estimate of the distinct postings listed in the seven days up to it.

    One summary per crawl stays in the warehouse, so a later call reads new crawls only.
    """
    folder = resumable_path(spark, "crawl_summaries", d, replaced_version(spark, d, "search_pages"))
    return rolling.rolling_links(rolling.crawl_summaries(_t(spark, d, "search_pages"), folder))


def crawl_health(spark: SparkSession, d: str) -> DataFrame:
    """Per crawl, captured search and posting pages counted by outcome."""
    return metrics.crawl_health(_t(spark, d, "search_pages"), _t(spark, d, "detail_pages"))


# ---------------------------------------------------------------- sources and sinks


def scan_postings(spark: SparkSession, d: str) -> DataFrame:
    """The posting store read with its declared schema (empty when it does not exist yet)."""
    return _scan_postings(spark, table_path(d, "postings"))


def write_outbox(spark: SparkSession, d: str) -> DataFrame:
    """The run's outbox of addressed messages, written after applying receipts."""
    params = run_params(spark)
    sent = state.mark_sent(_t(spark, d, "postings"), _t(spark, d, "delivery_receipts"))
    return _digest.publish(sent, params, scratch_path(spark, "write_outbox", "outbox"))


# ---------------------------------------------------------------- store maintenance


def mark_sent(spark: SparkSession, d: str) -> DataFrame:
    """The store with delivery flags set for postings that have a successful receipt."""
    return state.mark_sent(_t(spark, d, "postings"), _t(spark, d, "delivery_receipts"))


def purge_irrelevant(spark: SparkSession, d: str) -> DataFrame:
    """The store without postings not judged relevant."""
    return state.purge_irrelevant(_t(spark, d, "postings"))


def purge_stale(spark: SparkSession, d: str) -> DataFrame:
    """The store without unsent postings processed before the day."""
    return state.purge_stale(_t(spark, d, "postings"), run_params(spark).as_of)


def purge_store(spark: SparkSession, d: str) -> DataFrame:
    """The store after both purges; writes the next store state."""
    out, _ = _digest.purge(_t(spark, d, "postings"), run_params(spark), scratch_path(spark, "purge_store", "store"))
    return out


def check_store(spark: SparkSession, d: str) -> DataFrame:
    """One row per (posting, rule) the store breaks."""
    return state.check_store(_t(spark, d, "postings"))


def skill_demand(spark: SparkSession, d: str) -> DataFrame:
    """Per skill tag: stored postings asking for it, judged relevant and sent."""
    return market.skill_demand(_t(spark, d, "postings"))


def salary_by_city(spark: SparkSession, d: str) -> DataFrame:
    """Per city and currency: postings, salaried postings, salary bounds and the median midpoint."""
    return market.salary_by_city(_t(spark, d, "postings"))


def store_history(spark: SparkSession, d: str) -> DataFrame:
    """Per posting id, the states it passed through from run to run, with purges and returns."""
    return history.store_history(_t(spark, d, "store_states"))


def store_changes(spark: SparkSession, d: str) -> DataFrame:
    """The inserts, updates and deletes between the stores of consecutive runs, written as one change set per run."""
    changes = history.store_changes(_t(spark, d, "store_states"))
    path = scratch_path(spark, "store_changes")
    changes.repartition("run_ts").write.partitionBy("run_ts").parquet(path)
    return spark.read.schema(changes.schema).parquet(path).select(*changes.columns)


def delivery_report(spark: SparkSession, d: str) -> DataFrame:
    """Per posting offered to the channel, whether it was delivered and how often it was offered again."""
    return history.delivery_report(_t(spark, d, "outbox_messages"), _t(spark, d, "delivery_receipts"))


def outbox_dedup(spark: SparkSession, d: str) -> DataFrame:
    """One message per posting id from the outboxes of all runs, the earliest."""
    return history.first_offers(_t(spark, d, "outbox_messages"))


def posting_changes(spark: SparkSession, d: str) -> DataFrame:
    """Fields of stored postings that the site shows differently since they were stored."""
    return history.posting_changes(_t(spark, d, "detail_pages"), _t(spark, d, "postings"), _t(spark, d, "city_forms"))


# ---------------------------------------------------------------- enrichment


def _roles(spark: SparkSession, d: str) -> Column:
    return enrich.role_text(_t(spark, d, "target_roles"))


def relevance_requests(spark: SparkSession, d: str) -> DataFrame:
    """One yes-or-no relevance prompt per posting awaiting judgement."""
    pending = state.pending_relevance(_t(spark, d, "postings"), run_params(spark).as_of)
    return enrich.relevance_requests(pending, _roles(spark, d))


def summary_requests(spark: SparkSession, d: str) -> DataFrame:
    """One JSON-summary prompt per relevant posting whose summary is incomplete."""
    pending = state.pending_summary(_t(spark, d, "postings"), run_params(spark).as_of)
    return enrich.summary_requests(pending)


def resolve_attempts(spark: SparkSession, d: str) -> DataFrame:
    """Per model request, its final outcome and reply, or that it is still open."""
    return enrich.resolve_attempts(_t(spark, d, "model_attempts")).select(*enrich.RESOLVED_COLUMNS)


def response_text(spark: SparkSession, d: str) -> DataFrame:
    """The reply text of each successful model response envelope."""
    return enrich.response_text(_t(spark, d, "model_attempts"))


def retry_schedule(spark: SparkSession, d: str) -> DataFrame:
    """Open model requests with their next attempt number and when it is due."""
    return enrich.retry_schedule(_t(spark, d, "model_attempts"))


def reuse_replies(spark: SparkSession, d: str) -> DataFrame:
    """Open model requests answered from logged replies to the same prompt."""
    return enrich.reuse_replies(_t(spark, d, "model_requests"), _t(spark, d, "model_attempts"))


def relevance_verdicts(spark: SparkSession, d: str) -> DataFrame:
    """Verdicts for the day's unjudged postings from the logged relevance replies."""
    return enrich.verdicts_for(_t(spark, d, "postings"), _t(spark, d, "model_attempts"), run_params(spark).as_of)


def parse_summaries(spark: SparkSession, d: str) -> DataFrame:
    """Parsed summaries for the day's pending postings from the logged summary replies."""
    return enrich.summaries_for(_t(spark, d, "postings"), _t(spark, d, "model_attempts"), run_params(spark).as_of)


def summary_lists(spark: SparkSession, d: str) -> DataFrame:
    """The list fields of every final summary reply coerced to arrays of strings."""
    return enrich.summary_lists(_t(spark, d, "model_attempts"))


def batch_inference_job(spark: SparkSession, d: str, model_factory: ModelFactory) -> DataFrame:
    """Score today's relevance and summary requests with a model, in slices; a failed job goes on where it stopped."""
    params = run_params(spark)
    postings = _t(spark, d, "postings")
    requests = enrich.relevance_requests(state.pending_relevance(postings, params.as_of), _roles(spark, d)).unionByName(
        enrich.summary_requests(state.pending_summary(postings, params.as_of))
    )
    version = f"{params.run_id} {params.as_of} {replaced_version(spark, d, 'postings', 'target_roles')}"
    return sliced_inference(requests, model_factory, resumable_path(spark, "model_attempts", d, version))


def inference_retry_loop(spark: SparkSession, d: str, model_factory: ModelFactory) -> DataFrame:
    """Re-issue the attempt log's open requests until each is final; one resolved row per request.

    Prompts are rebuilt from the stored postings, whatever their state now.
    """
    postings = _t(spark, d, "postings")
    prompts = enrich.relevance_requests(postings, _roles(spark, d)).unionByName(enrich.summary_requests(postings))
    prompts = prompts.groupBy(F.col("id").alias("posting_id"), "task").agg(F.min("prompt").alias("prompt"))
    log = retry_rounds(_t(spark, d, "model_attempts"), prompts, model_factory)
    return enrich.resolve_attempts(log).select(*enrich.RESOLVED_COLUMNS)


# ---------------------------------------------------------------- rendering


def escape_markdown(spark: SparkSession, d: str) -> DataFrame:
    """Title and company of each stored posting with message-markup characters escaped."""
    return render.escape_fields(_t(spark, d, "postings"))


def bullet_lists(spark: SparkSession, d: str) -> DataFrame:
    """The stored summary lists of each posting rendered as escaped bullet lines."""
    return render.bullet_lists(_t(spark, d, "postings"))


def render_messages(spark: SparkSession, d: str) -> DataFrame:
    """One message text per posting ready to publish."""
    return render.render_messages(ready_to_publish(spark, d))


# ---------------------------------------------------------------- jobs


def ingest_postings(spark: SparkSession, d: str) -> DataFrame:
    """Captured pages turned into newly stored postings; writes the next store state."""
    params = run_params(spark)
    root = scratch_path(spark, "ingest_postings")
    result = _ingest.ingest(
        _t(spark, d, "search_pages"), _t(spark, d, "detail_pages"), _t(spark, d, "postings"),
        _t(spark, d, "city_forms"), params.run_ts, f"{root}/store", f"{root}/quarantine",
    )
    return result.state


def backfill_crawls(spark: SparkSession, d: str) -> DataFrame:
    """Every captured crawl ingested in turn, with counts per crawl.

    Like ``incremental_run`` it resumes from the warehouse folder: finished crawls are skipped.
    """
    return _backfill.backfill_crawls(
        _t(spark, d, "search_pages"), _t(spark, d, "detail_pages"), _t(spark, d, "postings"), _t(spark, d, "city_forms"),
        resumable_path(spark, "backfill_crawls", d, replaced_version(spark, d, "search_pages", "detail_pages", "postings")),
    )


def _digest_on(spark: SparkSession, d: str, postings: DataFrame, root: str) -> _digest.DigestResult:
    return _digest.daily_digest(
        postings, _t(spark, d, "model_attempts"), _t(spark, d, "delivery_receipts"), _roles(spark, d),
        run_params(spark), f"{root}/run", f"{root}/store", f"{root}/outbox",
    )


def daily_digest(spark: SparkSession, d: str) -> DataFrame:
    """The day's enrichment: receipts, verdicts, summaries, the outbox, then the purge."""
    return _digest_on(spark, d, _t(spark, d, "postings"), scratch_path(spark, "daily_digest")).state


def catch_up_digests(spark: SparkSession, d: str) -> DataFrame:
    """The messages of every day missed up to the run's day, published before anything is purged."""
    return _catch_up.catch_up_digests(
        _t(spark, d, "postings"), _t(spark, d, "model_attempts"), _t(spark, d, "delivery_receipts"), _roles(spark, d),
        run_params(spark), resumable_path(spark, "catch_up_digests", d, f"{replaced_version(spark, d, 'postings')} {run_params(spark)}"))


def posting_trace(spark: SparkSession, d: str) -> DataFrame:
    """Per posting link found: the terms that found it, how far it got and why it stopped there."""
    return trace.posting_trace(_facts(spark, d), _t(spark, d, "detail_pages"), _t(spark, d, "postings"),
                               _t(spark, d, "delivery_receipts"), run_params(spark).as_of)


def judge_relevance(spark: SparkSession, d: str) -> DataFrame:
    """The store with the day's unjudged postings judged from logged replies."""
    params = run_params(spark)
    root = scratch_path(spark, "judge_relevance")
    postings = _t(spark, d, "postings")
    resolved = enrich.resolve_attempts(_t(spark, d, "model_attempts"))
    path = write_state(_digest.judge(postings, resolved, _roles(spark, d), params, root), f"{root}/store")
    return read_state(spark, path)


def summarize_pending(spark: SparkSession, d: str) -> DataFrame:
    """The store with the day's pending summaries filled from logged replies."""
    params = run_params(spark)
    root = scratch_path(spark, "summarize_pending")
    postings = _t(spark, d, "postings")
    resolved = enrich.resolve_attempts(_t(spark, d, "model_attempts"))
    path = write_state(_digest.summarise(postings, resolved, params, root), f"{root}/store")
    return read_state(spark, path)


def run_funnel(spark: SparkSession, d: str) -> DataFrame:
    """Row counts of one ingest-and-digest run, stage by stage.

    Every count is taken by Spark from the run's own tables (the cached
    candidates, the written store, the verdict, summary and outbox tables).
    """
    params = run_params(spark)
    root = scratch_path(spark, "run_funnel")
    postings = _t(spark, d, "postings")
    known = postings.count()
    ing = _ingest.ingest(
        _facts(spark, d), _t(spark, d, "detail_pages"), postings, _t(spark, d, "city_forms"),
        params.run_ts, f"{root}/store", f"{root}/quarantine", link_counts=True,
    )
    dig = _digest_on(spark, d, ing.state, f"{root}/digest")
    counts = {"known": known, **ing.counts, **dig.counts}
    order = ["known", "found", "new", "parsed", "saved", "bad_dates", "to_judge", "to_summarise", "to_publish",
             "purged_irrelevant", "purged_stale"]
    return spark.createDataFrame([(stage, counts[stage]) for stage in order], "stage string, rows bigint")


# ---------------------------------------------------------------- streams


def stream_new_links(spark: SparkSession, d: str) -> DataFrame:
    """Unknown canonical links from a stream of search pages, once per crawl."""
    return streams.stream_new_links(spark, d, _t(spark, d, "postings"), scratch_path(spark, "stream_new_links"))


def stream_attempts(spark: SparkSession, d: str) -> DataFrame:
    """Final outcomes of a stream of model attempts, one row per request."""
    return streams.stream_attempts(spark, d, scratch_path(spark, "stream_attempts"))


def stream_receipts(spark: SparkSession, d: str) -> DataFrame:
    """The store after applying a stream of delivery receipts."""
    return streams.stream_receipts(spark, d, _t(spark, d, "postings"), scratch_path(spark, "stream_receipts"))


def stream_ingest_pages(spark: SparkSession, d: str) -> DataFrame:
    """The store after ingesting a stream of captured posting pages."""
    return streams.stream_ingest_pages(
        spark, d, _t(spark, d, "search_pages"), _t(spark, d, "postings"), _t(spark, d, "city_forms"),
        scratch_path(spark, "stream_ingest_pages"),
    )


def incremental_run(spark: SparkSession, d: str) -> DataFrame:
    """The store after ingesting and publishing whatever pages and receipts arrived since the last run.

    Progress and store states stay in the warehouse folder, so name one with
    ``hirelake.warehouse`` to resume in a later session.
    """
    return streams.incremental_run(
        spark, d, _t(spark, d, "search_pages"), _t(spark, d, "postings"), _t(spark, d, "model_attempts"),
        _t(spark, d, "delivery_receipts"), _t(spark, d, "city_forms"), _roles(spark, d), run_params(spark),
        resumable_path(spark, "incremental_run", d, replaced_version(spark, d, "detail_pages", "delivery_receipts", "postings")),
    )

