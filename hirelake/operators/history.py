"""What happened to postings over time: store states run by run, repeated offers, and changes on the site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import WS_CLASS, strip
from ..functions.urls import canonical_url
from ..sources.schemas import ASSEMBLED_COLUMNS, POSTING_COLUMNS
from ..sources.tables import spread, stored
from . import normalize, pages
from .state import SUMMARY_COLUMNS

# States of a stored posting; if one run holds several for an id, the last of them counts.
STATES = ["unjudged", "irrelevant", "relevant", "summarised", "sent"]
ABSENT = "absent"

# Fields compared with the site: the text fields of the posting record.
COMPARED = ASSEMBLED_COLUMNS[ASSEMBLED_COLUMNS.index("title"):ASSEMBLED_COLUMNS.index("published_date") + 1]


def _state_number() -> Column:
    """Place in ``STATES`` of a stored row."""
    summarised = F.lit(True)
    for c in SUMMARY_COLUMNS:
        summarised = summarised & F.col(c).isNotNull()
    return (
        F.when(F.col("sent_to_telegram").eqNullSafe(True), 4)
        .when(F.col("is_relevant").isNull(), 0)
        .when(~F.col("is_relevant"), 1)
        .when(summarised, 3)
        .otherwise(2)
    )


def store_history(store_states: DataFrame) -> DataFrame:
    """Per posting id, the states that it passed through from its first run to the last run of all.

    A run that does not hold the id counts as 'absent'; equal neighbours are
    merged.  ``purges`` counts the absences and ``reingests`` the returns.  Only
    the changes of an id are gathered, never its rows.
    """
    in_time = Window.orderBy("run_ts")  # over one row per run
    runs = store_states.select("run_ts").distinct().select(
        "run_ts", F.row_number().over(in_time).alias("run"), F.lead("run_ts").over(in_time).isNull().alias("last_run"))
    held = store_states.groupBy("id", "run_ts").agg(F.max(_state_number()).alias("state")).join(runs, "run_ts")
    of_id = Window.partitionBy("id").orderBy("run")
    steps = held.select(
        "id", "run", "run_ts", "state",
        F.lag("state").over(of_id).alias("before"),
        F.coalesce(F.col("run") - F.lag("run").over(of_id) > 1, F.lit(False)).alias("returned"),
        (F.lead("run").over(of_id).isNull() & ~F.col("last_run")).alias("left"),
    )
    name = F.element_at(F.lit(STATES), F.col("state") + 1)
    entries = F.array_compact(F.array(
        F.when(F.col("returned"), F.lit(ABSENT)),
        F.when(F.col("returned") | ~F.col("state").eqNullSafe(F.col("before")), name),
        F.when(F.col("left"), F.lit(ABSENT)),
    ))
    out = steps.withColumn("entries", entries).groupBy("id").agg(
        F.array_sort(F.collect_list(F.when(F.size("entries") > 0, F.struct("run", "entries")))).alias("changes"),
        (F.count_if("returned") + F.count_if("left")).cast("int").alias("purges"),
        F.count_if("returned").cast("int").alias("reingests"),
        F.min("run_ts").alias("first_run"),
    )
    return out.select("id", F.flatten("changes.entries").alias("states"), "purges", "reingests", "first_run")


def first_offers(outbox_messages: DataFrame) -> DataFrame:
    """One message per posting id from the outboxes of all runs: the earliest, as it may be delivered already.

    Ties go to the least chat, text and parse mode.  A later run's outbox never
    changes a message chosen before.
    """
    order = ["run_ts", "chat_id", "text", "parse_mode"]
    first = outbox_messages.groupBy("id").agg(F.min(F.struct(*order)).alias("m"))
    return first.select("m.run_ts", "id", "m.chat_id", "m.text", "m.parse_mode")


def _one_spaced(c: str) -> Column:
    return strip(F.regexp_replace(F.col(c), f"(?U){WS_CLASS}+", " "))


def captured_records(detail_pages: DataFrame, captures: DataFrame, city_forms: DataFrame) -> DataFrame:
    """``link, fetched_at, captured``: the posting record of each capture named by canonical link and time.

    Only these pages are read for their fields.  Of pages with the same link and
    time, the least record in column order counts.
    """
    wanted = captures.select(F.col("link").alias("canonical_url"), "fetched_at").distinct()
    found = spread(detail_pages).withColumn("canonical_url", canonical_url("url")).join(
        wanted, ["canonical_url", "fetched_at"], "left_semi")
    usable = pages.classify_pages(found).where(F.col("reason").isNull())
    assembled = normalize.assemble_postings(pages.raw_fields(usable), city_forms)
    return assembled.groupBy(F.col("canonical_url").alias("link"), "fetched_at").agg(
        F.min(F.struct(*[c for c in ASSEMBLED_COLUMNS if c != "fetched_at"])).alias("captured"))


def refresh_store(verdicts: DataFrame, detail_pages: DataFrame, postings: DataFrame, city_forms: DataFrame) -> DataFrame:
    """The store with the fields of every posting as its newest usable capture states them.

    ``verdicts`` are those of ``pages.valid_pages`` on ``detail_pages``.  The fields
    from title to publication day are replaced, also where the page no longer
    states a value; id, link, times, relevance, summaries and the delivery flag stay.
    Postings without a usable capture stay as they are.
    """
    link = canonical_url("url").alias("link")
    known = postings.select(link).distinct()
    newest = stored(
        verdicts.where("valid").select(link, "fetched_at").join(known, "link", "left_semi").groupBy("link").agg(
            F.max("fetched_at").alias("fetched_at")), "newest_captures")
    captured = captured_records(detail_pages, newest, city_forms).select("link", "captured")
    fields = [c for c in ASSEMBLED_COLUMNS if c not in ("url", "fetched_at")]
    return postings.withColumn("link", link).join(captured, "link", "left").select(*[
        F.when(F.col("captured").isNotNull(), F.col(f"captured.{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c)
        for c in POSTING_COLUMNS])


def posting_changes(detail_pages: DataFrame, postings: DataFrame, city_forms: DataFrame) -> DataFrame:
    """Fields of stored postings that read differently on the site now: one row per id and field.

    Every posting is compared with its newest usable capture after it was
    stored.  That capture is found from URLs and times alone; fields are then
    extracted from these pages only.  White space inside descriptions does not count.
    """
    captures = pages.valid_pages(detail_pages).where("valid").select(canonical_url("url").alias("link"), "fetched_at")
    known = postings.select("id", canonical_url("url").alias("link"), "processed_at")
    newest = stored(
        captures.distinct().join(known, "link").where("fetched_at > processed_at")
        .groupBy("id", "link").agg(F.max("fetched_at").alias("fetched_at")), "newest_captures")

    captured = captured_records(detail_pages, newest, city_forms)
    stored_rows = postings.withColumn("schedule", F.nullif("schedule", F.lit("NaN"))).select("id", F.struct(*COMPARED).alias("stored"))
    pairs = newest.join(captured, ["link", "fetched_at"]).join(stored_rows, "id")
    for side in ("stored", "captured"):
        pairs = pairs.withColumn(side, F.col(side).withField("description", _one_spaced(f"{side}.description")))
    fields = F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"stored.{c}").alias("stored_value"), F.col(f"captured.{c}").alias("captured_value"))
        for c in COMPARED])
    return pairs.select("id", F.col("fetched_at").alias("captured_at"), F.inline(fields)).where(
        ~F.col("stored_value").eqNullSafe(F.col("captured_value"))
    ).select("id", "field", "stored_value", "captured_value", "captured_at")


def store_changes(store_states: DataFrame) -> DataFrame:
    """The inserts, updates and deletes that turn each run's store into the next run's.

    ``run_ts, id, op`` and the row's values after the change, NULL for a delete.
    Applied in run order to an empty table they give every run's store.  If a run
    holds differing rows for one id, the greatest counts.
    """
    values = [c for c in store_states.columns if c not in ("run_ts", "id")]
    rows = store_states.groupBy("run_ts", "id").agg(F.max(F.struct(*values)).alias("row"))
    # One row per run, so one task numbers them.
    runs = store_states.select("run_ts").distinct().withColumn("run", F.row_number().over(Window.orderBy("run_ts")))
    by_id = Window.partitionBy("id").orderBy("run")
    steps = rows.join(runs, "run_ts").select(
        "run_ts", "run", "id", "row", F.lag("run").over(by_id).alias("before"), F.lag("row").over(by_id).alias("old"),
        F.lead("run").over(by_id).alias("next"))
    op = F.when(F.col("before").isNull() | (F.col("before") < F.col("run") - 1), "insert").when(~F.col("row").eqNullSafe(F.col("old")), "update")
    written = steps.select("run_ts", "id", op.alias("op"), "row.*").where("op IS NOT NULL")
    # A row that the next run lacks was deleted by that run, if there was one.
    gone = steps.where("next IS NULL OR next > run + 1").select((F.col("run") + 1).alias("run"), "id").join(runs, "run")
    return written.unionByName(gone.select("run_ts", "id", F.lit("delete").alias("op")), allowMissingColumns=True)


def delivery_report(outbox_messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per posting offered: whether it was delivered, refused or never confirmed, and how often it was offered again.

    ``repeats`` counts the runs that offered it after its delivery, which may have
    reached readers twice.  Repeated rows change nothing.
    """
    failed = F.col("ok").eqNullSafe(False)
    outcomes = receipts.select(F.col("posting_id").alias("id"), "ok", "error", "received_at").distinct().groupBy("id").agg(
        F.min(F.when(F.col("ok"), F.col("received_at"))).alias("delivered_at"),
        F.count_if(failed).alias("failures"),
        F.max(F.when(failed, F.struct("received_at", "error")))["error"].alias("last_error"))
    offers = outbox_messages.groupBy("id").agg(F.collect_set("run_ts").alias("runs"))
    late = F.filter("runs", lambda run: run > F.col("delivered_at"))
    status = F.when(F.col("delivered_at").isNotNull(), "delivered").when(F.col("failures") > 0, "refused").otherwise("unconfirmed")
    count = lambda c: F.coalesce(c.cast("bigint"), F.lit(0).cast("bigint"))
    return offers.join(outcomes, "id", "full").select(
        "id", status.alias("status"), count(F.size(F.coalesce("runs", F.array()))).alias("offers"), "delivered_at",
        count(F.col("failures")).alias("failures"), "last_error",
        count(F.when(F.col("delivered_at").isNotNull() & F.col("runs").isNotNull(), F.size(late))).alias("repeats"))


# ---------------------------------------------------------------- DuckDB statements of the same results
# Each states, in DuckDB SQL over the tables registered as views, what the job of
# the same name returns; the tests compare the two.

STORE_HISTORY_SQL = """
WITH judged AS (
  SELECT id, run_ts, max(CASE WHEN sent_to_telegram THEN '4sent' WHEN is_relevant IS NULL THEN '0unjudged' WHEN NOT is_relevant THEN '1irrelevant'
      WHEN summary_duties IS NOT NULL AND summary_requirements IS NOT NULL AND summary_company IS NOT NULL THEN '3summarised'
      ELSE '2relevant' END) AS state
  FROM store_states GROUP BY ALL),
ids AS (SELECT id, min(run_ts) AS first_run FROM judged GROUP BY id),
runs AS (SELECT DISTINCT run_ts FROM store_states),
every_run AS (
  SELECT ids.id, ids.first_run, runs.run_ts, coalesce(state[2:], 'absent') AS state
  FROM ids JOIN runs ON runs.run_ts >= ids.first_run LEFT JOIN judged ON judged.id = ids.id AND judged.run_ts = runs.run_ts),
marked AS (SELECT *, lag(state) OVER (PARTITION BY id ORDER BY run_ts) AS before FROM every_run)
SELECT id, list(state ORDER BY run_ts) AS states, count(*) FILTER (state = 'absent')::INTEGER AS purges,
       count(*) FILTER (before = 'absent')::INTEGER AS reingests, first_run
FROM marked WHERE state IS DISTINCT FROM before GROUP BY id, first_run
"""

OUTBOX_DEDUP_SQL = """
SELECT run_ts, id, chat_id, text, parse_mode FROM outbox_messages
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts, chat_id, text, parse_mode) = 1
"""

STORE_CHANGES_SQL = """
WITH runs AS (SELECT run_ts, row_number() OVER (ORDER BY run_ts) AS run FROM (SELECT DISTINCT run_ts FROM store_states)),
kept AS (
  SELECT * FROM store_states JOIN runs USING (run_ts)
  QUALIFY row_number() OVER (PARTITION BY run_ts, id ORDER BY url DESC NULLS LAST, published_at DESC NULLS LAST, processed_at DESC NULLS LAST,
    is_relevant DESC NULLS LAST, summary_duties DESC NULLS LAST, summary_requirements DESC NULLS LAST, summary_company DESC NULLS LAST,
    sent_to_telegram DESC NULLS LAST) = 1)
SELECT n.run_ts, n.id, CASE WHEN o.id IS NULL THEN 'insert' ELSE 'update' END AS op, n.url, n.published_at, n.processed_at, n.is_relevant,
       n.summary_duties, n.summary_requirements, n.summary_company, n.sent_to_telegram
FROM kept n LEFT JOIN kept o ON o.id = n.id AND o.run = n.run - 1
WHERE o.id IS NULL OR (n.url, n.published_at, n.processed_at, n.is_relevant, n.summary_duties, n.summary_requirements, n.summary_company,
  n.sent_to_telegram) IS DISTINCT FROM (o.url, o.published_at, o.processed_at, o.is_relevant, o.summary_duties, o.summary_requirements,
  o.summary_company, o.sent_to_telegram)
UNION ALL
SELECT r.run_ts, o.id, 'delete', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM kept o JOIN runs r ON r.run = o.run + 1 WHERE NOT EXISTS (SELECT 1 FROM kept n WHERE n.id = o.id AND n.run = r.run)
"""

DELIVERY_REPORT_SQL = """
WITH receipts AS (SELECT DISTINCT posting_id AS id, ok, error, received_at FROM delivery_receipts),
offers AS (SELECT DISTINCT id, run_ts FROM outbox_messages),
ids AS (SELECT id FROM receipts UNION SELECT id FROM offers),
outcomes AS (
  SELECT id, (SELECT min(received_at) FROM receipts r WHERE r.id = ids.id AND ok) AS delivered_at,
         (SELECT count(*) FROM receipts r WHERE r.id = ids.id AND NOT ok) AS failures,
         (SELECT error FROM receipts r WHERE r.id = ids.id AND NOT ok ORDER BY received_at DESC, error DESC NULLS LAST LIMIT 1) AS last_error
  FROM ids)
SELECT id, CASE WHEN delivered_at IS NOT NULL THEN 'delivered' WHEN failures > 0 THEN 'refused' ELSE 'unconfirmed' END AS status,
       (SELECT count(*) FROM offers o WHERE o.id = outcomes.id) AS offers, delivered_at, failures, last_error,
       (SELECT count(*) FROM offers o WHERE o.id = outcomes.id AND o.run_ts > delivered_at) AS repeats
FROM outcomes
"""
