"""The posting store's state machine as pure DataFrame transforms.

Each maintenance operator returns the next state of ``postings``; nothing is
updated in place.  A job writes that state to a new store folder.  Update
inputs are reduced to one row per ``id`` first, so a join never multiplies rows.

States: inserted unjudged and unsent -> judged (relevant or not) -> summarised
-> sent.  Unjudged and irrelevant rows are purged at the end of a run, and so
are unsent rows processed before the run's day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import ASSEMBLED_COLUMNS, POSTING_COLUMNS, READY_COLUMNS

SUMMARY_COLUMNS = ["summary_duties", "summary_requirements", "summary_company"]


def _day(as_of: dt.date | Column) -> Column:
    """The day of a run; a column gives every row a day of its own."""
    return F.lit(as_of).cast("date")


def _midnight(as_of: dt.date) -> Column:
    return F.lit(dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)).cast("timestamp")


def is_pending_relevance(as_of: dt.date) -> Column:
    return F.col("is_relevant").isNull() & (F.col("published_at") == _day(as_of))


def is_pending_summary(as_of: dt.date) -> Column:
    any_missing = F.col(SUMMARY_COLUMNS[0]).isNull()
    for c in SUMMARY_COLUMNS[1:]:
        any_missing = any_missing | F.col(c).isNull()
    return F.col("is_relevant").eqNullSafe(True) & (F.col("published_at") == _day(as_of)) & any_missing


def is_ready(as_of: dt.date) -> Column:
    all_set = F.lit(True)
    for c in SUMMARY_COLUMNS:
        all_set = all_set & F.col(c).isNotNull()
    return (
        F.col("is_relevant").eqNullSafe(True)
        & (F.col("published_at") == _day(as_of))
        & F.col("sent_to_telegram").eqNullSafe(False)
        & all_set
    )


def pending_relevance(postings: DataFrame, as_of: dt.date) -> DataFrame:
    """Today's postings still awaiting a relevance verdict."""
    return postings.where(is_pending_relevance(as_of)).select("id", "title", "description")


def pending_summary(postings: DataFrame, as_of: dt.date) -> DataFrame:
    """Today's relevant postings with at least one summary column missing (NS counts as set)."""
    return postings.where(is_pending_summary(as_of)).select("id", "description")


def ready_to_publish(postings: DataFrame, as_of: dt.date) -> DataFrame:
    """Today's relevant, fully summarised postings not yet sent."""
    return postings.where(is_ready(as_of)).select(*READY_COLUMNS)


# ---------------------------------------------------------------- inserts


def first_per_url(batch: DataFrame) -> DataFrame:
    """Per URL, the batch row with the least fetched_at; ties go to the least row in column order.

    A min over a struct is a partial aggregate: every task reduces its own rows
    per URL before the shuffle, so a promoted posting captured millions of times
    moves one row per task, not every capture.
    """
    order = ["fetched_at"] + [c for c in ASSEMBLED_COLUMNS if c != "fetched_at"]
    best = batch.groupBy("url").agg(F.min(F.struct(*order)).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in ASSEMBLED_COLUMNS])


def new_rows(postings: DataFrame, batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The batch's unseen URLs as unjudged, unsent postings; stored rows always win.

    Batch rows whose URL a stored row already has are dropped, then the first
    row per URL is kept.  The id is the hex SHA-256 of the URL, stable across
    reruns, so inserting the same batch again adds nothing.
    """
    candidates = batch.where(F.col("url").isNotNull() & (F.col("url") != ""))
    fresh = candidates.join(postings.select("url"), "url", "left_anti")
    return first_per_url(fresh).select(
        F.sha2("url", 256).alias("id"),
        *[c for c in ASSEMBLED_COLUMNS if c != "fetched_at"],
        F.lit(run_ts).cast("timestamp").alias("processed_at"),
        F.lit(None).cast("boolean").alias("is_relevant"),
        *[F.lit(None).cast("string").alias(c) for c in SUMMARY_COLUMNS],
        F.lit(False).alias("sent_to_telegram"),
    ).select(*POSTING_COLUMNS)


def insert_new(postings: DataFrame, batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The store with the batch's ``new_rows``."""
    return postings.select(*POSTING_COLUMNS).unionByName(new_rows(postings, batch, run_ts))


# ---------------------------------------------------------------- keyed updates


def _one_per_id(updates: DataFrame, cols: list[str]) -> DataFrame:
    """Reduce updates to one row per id (the greatest, so the choice is deterministic)."""
    best = updates.groupBy("id").agg(F.max(F.struct(*cols)).alias("_u"))
    return best.select("id", *[F.col(f"_u.{c}").alias(f"_new_{c}") for c in cols]).withColumn("_hit", F.lit(True))


def _apply(postings: DataFrame, updates: DataFrame, cols: list[str]) -> DataFrame:
    joined = postings.join(_one_per_id(updates, cols), "id", "left")
    hit = F.col("_hit").eqNullSafe(True)
    out = [F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c) for c in POSTING_COLUMNS]
    return joined.select(*out)


def apply_verdicts(postings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Set ``is_relevant`` by posting id; unknown ids add nothing."""
    return _apply(postings, verdicts.select("id", "is_relevant"), ["is_relevant"])


def apply_summaries(postings: DataFrame, summaries: DataFrame) -> DataFrame:
    """Overwrite all three summary columns by posting id.

    Both lists are joined with newlines; the company line is stored as is.
    """
    updates = summaries.select(
        "id",
        F.array_join("responsibilities", "\n").alias("summary_duties"),
        F.array_join("requirements", "\n").alias("summary_requirements"),
        F.col("about_company").alias("summary_company"),
    )
    return _apply(postings, updates, SUMMARY_COLUMNS)


def delivered_ids(receipts: DataFrame) -> DataFrame:
    """Ids with at least one successful delivery receipt (map-side reduced per id)."""
    return (
        receipts.where(F.col("ok").eqNullSafe(True))
        .select(F.col("posting_id").alias("id"))
        .distinct()
    )


def mark_sent(postings: DataFrame, receipts: DataFrame) -> DataFrame:
    """Set the delivery flag for postings with a successful receipt; nothing is ever unset."""
    sent = delivered_ids(receipts).withColumn("_delivered", F.lit(True))
    joined = postings.join(sent, "id", "left")
    flag = F.when(F.col("_delivered").eqNullSafe(True), F.lit(True)).otherwise(F.col("sent_to_telegram"))
    return joined.select(*[flag.alias(c) if c == "sent_to_telegram" else F.col(c) for c in POSTING_COLUMNS])


def _days(rows: DataFrame) -> list[dt.date | None]:
    return [r.published_at for r in rows.select("published_at").distinct().collect()]


def days_delivered(postings: DataFrame, receipts: DataFrame) -> list[dt.date | None]:
    """Publication days with postings that the receipts newly mark as sent."""
    return _days(postings.where(~F.col("sent_to_telegram").eqNullSafe(True)).join(delivered_ids(receipts), "id", "left_semi"))


def days_of_digest(postings: DataFrame, receipts: DataFrame, as_of: dt.date) -> list[dt.date | None]:
    """Publication days that a digest changes: the day itself, those with newly sent and those with purged postings."""
    purged = mark_sent(postings, receipts).where(~(keeps_relevant() & keeps_fresh(as_of)))
    return list({as_of, *days_delivered(postings, receipts), *_days(purged)})


# ---------------------------------------------------------------- purges


def keeps_relevant() -> Column:
    return F.col("is_relevant").eqNullSafe(True)


def keeps_fresh(as_of: dt.date) -> Column:
    stale = (F.col("sent_to_telegram") == F.lit(False)) & (F.col("processed_at") < _midnight(as_of))
    return ~F.coalesce(stale, F.lit(False))


def purge_irrelevant(postings: DataFrame) -> DataFrame:
    """Keep only rows judged relevant; FALSE and NULL go, whatever their dates."""
    return postings.where(keeps_relevant())


def purge_stale(postings: DataFrame, as_of: dt.date) -> DataFrame:
    """Drop unsent rows processed before the day's midnight; a NULL test keeps the row."""
    return postings.where(keeps_fresh(as_of))


def purge_store(postings: DataFrame, as_of: dt.date) -> DataFrame:
    return postings.where(keeps_relevant() & keeps_fresh(as_of))


# ---------------------------------------------------------------- checks

STORE_RULES = ["url_not_canonical", "id_mismatch", "sent_not_ready", "summary_unjudged"]


def check_store(postings: DataFrame) -> DataFrame:
    """One row per (id, rule) a stored row breaks; a clean store gives none."""
    from ..functions.text import strip

    url = F.col("url")
    any_summary_null = F.col(SUMMARY_COLUMNS[0]).isNull()
    any_summary_set = F.col(SUMMARY_COLUMNS[0]).isNotNull()
    for c in SUMMARY_COLUMNS[1:]:
        any_summary_null = any_summary_null | F.col(c).isNull()
        any_summary_set = any_summary_set | F.col(c).isNotNull()
    relevant = F.col("is_relevant").eqNullSafe(True)
    tests = {
        "url_not_canonical": F.coalesce(url.contains("?") | (strip(url) != url), F.lit(False)),
        "id_mismatch": ~F.col("id").eqNullSafe(F.sha2(url, 256)),
        "sent_not_ready": F.col("sent_to_telegram").eqNullSafe(True) & (~relevant | any_summary_null),
        "summary_unjudged": any_summary_set & ~relevant,
    }
    broken = F.array(*[F.when(t, F.lit(name)) for name, t in tests.items()])
    return (
        postings.select("id", F.explode(F.array_compact(broken)).alias("rule"))
        .distinct()
    )


# ---------------------------------------------------------------- DuckDB statements of the same results
# Each states, in DuckDB SQL over the tables registered as views, what the job of
# the same name returns for the day 2026-02-27; the tests compare the two.

# Python's str.isspace() characters, in RE2 syntax.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_POSTING_COLS = (
    "id, url, title, company, location, salary, salary_range, description, experience, employment_type, "
    "schedule, working_hours, work_format, skills, published_date, published_at, processed_at, is_relevant, "
    "summary_duties, summary_requirements, summary_company, sent_to_telegram"
)

PENDING_RELEVANCE_SQL = """
SELECT id, title, description FROM postings
WHERE is_relevant IS NULL AND published_at = DATE '2026-02-27'
"""

PENDING_SUMMARY_SQL = """
SELECT id, description FROM postings
WHERE is_relevant AND published_at = DATE '2026-02-27'
  AND (summary_duties IS NULL OR summary_requirements IS NULL OR summary_company IS NULL)
"""

READY_TO_PUBLISH_SQL = """
SELECT id, title, company, location, salary, salary_range, experience, employment_type, schedule,
       working_hours, work_format, published_at, summary_duties, summary_requirements, summary_company, url
FROM postings
WHERE is_relevant AND published_at = DATE '2026-02-27' AND sent_to_telegram = FALSE
  AND summary_duties IS NOT NULL AND summary_requirements IS NOT NULL AND summary_company IS NOT NULL
"""

PURGE_IRRELEVANT_SQL = f"SELECT {_POSTING_COLS} FROM postings WHERE is_relevant IS TRUE"

PURGE_STALE_SQL = f"""
SELECT {_POSTING_COLS} FROM postings
WHERE NOT coalesce(sent_to_telegram = FALSE AND processed_at < TIMESTAMPTZ '2026-02-27 00:00:00+00', FALSE)
"""

PURGE_STORE_SQL = f"""
SELECT {_POSTING_COLS} FROM postings
WHERE is_relevant IS TRUE
  AND NOT coalesce(sent_to_telegram = FALSE AND processed_at < TIMESTAMPTZ '2026-02-27 00:00:00+00', FALSE)
"""

MARK_SENT_SQL = f"""
WITH sent AS (SELECT DISTINCT posting_id AS sent_id FROM delivery_receipts WHERE ok IS TRUE),
marked AS (
  SELECT p.* EXCLUDE (sent_to_telegram),
         CASE WHEN s.sent_id IS NOT NULL THEN TRUE ELSE p.sent_to_telegram END AS sent_to_telegram
  FROM postings p LEFT JOIN sent s ON p.id = s.sent_id
)
SELECT {_POSTING_COLS} FROM marked
"""

CHECK_STORE_SQL = rf"""
SELECT DISTINCT id, rule FROM (
  SELECT id, 'url_not_canonical' AS rule FROM postings
  WHERE contains(url, '?') OR regexp_matches(url, '^{_WS}|{_WS}$')
  UNION ALL SELECT id, 'id_mismatch' FROM postings WHERE id IS DISTINCT FROM sha256(url)
  UNION ALL SELECT id, 'sent_not_ready' FROM postings WHERE sent_to_telegram IS TRUE AND
      (is_relevant IS NOT TRUE OR summary_duties IS NULL OR summary_requirements IS NULL OR summary_company IS NULL)
  UNION ALL SELECT id, 'summary_unjudged' FROM postings WHERE is_relevant IS NOT TRUE AND
      (summary_duties IS NOT NULL OR summary_requirements IS NOT NULL OR summary_company IS NOT NULL)
)
"""
