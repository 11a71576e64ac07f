"""End-to-end jobs and streams on the sample tables: idempotence, restart and stream-equals-batch."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from hirelake.operators import enrich, links, state
from hirelake.plans import digest, ingest
from hirelake.session import DEMO_RUN
from hirelake.sources.tables import read_table, scan_postings, store_versions
from hirelake.streaming import jobs as streams

COLS = ["id", "url", "title", "is_relevant", "sent_to_telegram", "summary_company"]


def rows(df, cols=COLS):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_adds_new_urls_once(spark, sf001, tmp_dir):
    t = {n: read_table(spark, sf001, n) for n in ["search_pages", "detail_pages", "postings", "city_forms"]}
    first = ingest.ingest(t["search_pages"], t["detail_pages"], t["postings"], t["city_forms"], DEMO_RUN.run_ts,
                          f"{tmp_dir}/store", f"{tmp_dir}/q1")
    assert first.inserted > 0
    out = first.state
    assert out.select("url").distinct().count() == out.count()
    assert state.check_store(out.join(t["postings"].select("id"), "id", "left_anti")).count() == 0
    again = ingest.ingest(t["search_pages"], t["detail_pages"], out, t["city_forms"], DEMO_RUN.run_ts,
                          f"{tmp_dir}/store", f"{tmp_dir}/q2")
    assert again.inserted == 0
    assert len(store_versions(spark, f"{tmp_dir}/store")) == 2
    assert scan_postings(spark, f"{tmp_dir}/store").count() == out.count()
    assert spark.read.parquet(f"{tmp_dir}/q1").where(F.col("reason").isNull()).count() == 0


def test_digest_is_idempotent(spark, sf001, tmp_dir):
    t = {n: read_table(spark, sf001, n) for n in ["postings", "model_attempts", "delivery_receipts", "target_roles"]}
    roles = enrich.role_text(t["target_roles"])
    one = digest.daily_digest(t["postings"], t["model_attempts"], t["delivery_receipts"], roles, DEMO_RUN,
                              f"{tmp_dir}/run1", f"{tmp_dir}/store", f"{tmp_dir}/outbox")
    first_outbox = sorted(r.id for r in one.outbox.collect())
    first_rows = rows(one.state)
    two = digest.daily_digest(one.state, t["model_attempts"], t["delivery_receipts"], roles, DEMO_RUN,
                              f"{tmp_dir}/run2", f"{tmp_dir}/store", f"{tmp_dir}/outbox")
    assert first_rows == rows(two.state)
    assert one.state.where(~F.col("is_relevant").eqNullSafe(True)).count() == 0
    assert first_outbox == sorted(r.id for r in two.outbox.collect())
    sent_before = {r.id for r in state.mark_sent(t["postings"], t["delivery_receipts"]).where("sent_to_telegram").collect()}
    sent_after = {r.id for r in one.state.where("sent_to_telegram").collect()}
    assert sent_after <= sent_before


def _split_files(spark, sf001, name, tmp_dir, key):
    """Write a table as several files, one per key value, so a stream sees several batches."""
    df = read_table(spark, sf001, name)
    folder = f"{tmp_dir}/{name}_files"
    for i, k in enumerate(sorted(r[0] for r in df.select(key).distinct().collect())):
        df.where(F.col(key) == k).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}")
    return folder


def test_stream_new_links_equals_batch_and_survives_restart(spark, sf001, tmp_dir):
    folder = _split_files(spark, sf001, "search_pages", tmp_dir, "crawl_id")
    postings = read_table(spark, sf001, "postings")
    src = f"{folder}/*"
    out_dir = f"{tmp_dir}/new_links"
    first = streams.stream_new_links(spark, src, postings, out_dir, name="*")
    again = streams.stream_new_links(spark, src, postings, out_dir, name="*")
    found = links.harvest_links(read_table(spark, sf001, "search_pages")).select(
        "crawl_id", links.canonical_url("href").alias("url")).where("url IS NOT NULL AND url <> ''").distinct()
    batch = found.join(links.stored_urls(postings), "url", "left_anti")
    assert rows(first, ["crawl_id", "url"]) == rows(batch, ["crawl_id", "url"]) == rows(again, ["crawl_id", "url"])


def test_stream_attempts_equals_batch(spark, sf001, tmp_dir):
    out_dir = f"{tmp_dir}/attempts"
    got = streams.stream_attempts(spark, sf001, out_dir)
    again = streams.stream_attempts(spark, sf001, out_dir)
    batch = enrich.resolve_attempts(read_table(spark, sf001, "model_attempts")).where("final")
    cols = enrich.RESOLVED_COLUMNS
    assert rows(got, cols) == rows(batch, cols) == rows(again, cols)


def test_stream_attempts_resolves_a_gap_once(spark, tmp_dir):
    """Attempts made up for this test: request 'gap' lacks its first attempt until the last file."""
    schema = "request_id string, posting_id string, task string, attempt int, outcome string, http_status int, body string, attempted_at timestamp"
    noon = dt.datetime(2026, 2, 27, 12)
    row = lambda request, attempt, outcome: (request, "p", "relevance", attempt, outcome, None, "{}", noon + dt.timedelta(minutes=attempt))
    add = lambda *rows: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/model_attempts.parquet")
    run = lambda: sorted((r.request_id, r.outcome, r.attempts) for r in streams.stream_attempts(spark, tmp_dir, f"{tmp_dir}/out").collect())
    add(row("whole", 1, "ok"), row("gap", 2, "ok"), row("open", 1, "rate_limited"))
    first = [("gap", "ok", 1), ("whole", "ok", 1)]
    assert run() == first and run() == first
    add(row("gap", 1, "rate_limited"))
    assert run() == [("gap", "ok", 2), ("whole", "ok", 1)]


def test_stream_receipts_equals_mark_sent(spark, sf001, tmp_dir):
    postings = read_table(spark, sf001, "postings")
    got = streams.stream_receipts(spark, sf001, postings, f"{tmp_dir}/receipts")
    expected = state.mark_sent(postings, read_table(spark, sf001, "delivery_receipts"))
    assert rows(got) == rows(expected)
    again = streams.stream_receipts(spark, sf001, postings, f"{tmp_dir}/receipts")
    assert rows(again) == rows(expected)


def test_stream_ingest_matches_batch_ingest(spark, sf001, tmp_dir):
    t = {n: read_table(spark, sf001, n) for n in ["search_pages", "postings", "city_forms", "detail_pages"]}
    got = streams.stream_ingest_pages(spark, sf001, t["search_pages"], t["postings"], t["city_forms"], f"{tmp_dir}/ing")
    batch = ingest.ingest(t["search_pages"], t["detail_pages"], t["postings"], t["city_forms"], DEMO_RUN.run_ts,
                          f"{tmp_dir}/bstore", f"{tmp_dir}/bq").state
    cols = ["id", "url", "title", "company", "location", "salary_range", "skills", "published_at"]
    assert rows(got, cols) == rows(batch, cols)
    assert got.where(F.col("processed_at") > dt.datetime(2026, 1, 1)).count() == got.count()


def test_incremental_run_restarts_without_change(spark, sf001, tmp_dir):
    t = {n: read_table(spark, sf001, n) for n in
         ["search_pages", "postings", "model_attempts", "delivery_receipts", "city_forms", "target_roles"]}
    roles = enrich.role_text(t["target_roles"])
    args = (spark, sf001, t["search_pages"], t["postings"], t["model_attempts"], t["delivery_receipts"],
            t["city_forms"], roles, DEMO_RUN, f"{tmp_dir}/inc")
    first = rows(streams.incremental_run(*args))
    again = streams.incremental_run(*args)
    assert rows(again) == first
    assert again.select("url").distinct().count() == again.count()
    assert again.where(~F.col("is_relevant").eqNullSafe(True)).count() == 0


def test_incremental_run_on_receipts_alone_and_on_a_new_day(spark, sf0001, tmp_dir):
    t = {n: read_table(spark, sf0001, n) for n in
         ["search_pages", "detail_pages", "postings", "model_attempts", "delivery_receipts", "city_forms", "target_roles"]}
    roles = enrich.role_text(t["target_roles"])
    for name in ("detail_pages", "delivery_receipts"):
        t[name].write.parquet(f"{tmp_dir}/{name}.parquet")

    def run(params):
        receipts = read_table(spark, tmp_dir, "delivery_receipts")
        return streams.incremental_run(spark, tmp_dir, t["search_pages"], t["postings"], t["model_attempts"], receipts,
                                       t["city_forms"], roles, params, f"{tmp_dir}/run")

    unsent = run(DEMO_RUN).where("NOT sent_to_telegram").first().id
    versions = len(store_versions(spark, f"{tmp_dir}/run/store"))
    assert run(DEMO_RUN).where(F.col("id") == unsent).first().sent_to_telegram is False
    assert len(store_versions(spark, f"{tmp_dir}/run/store")) == versions

    receipt = t["delivery_receipts"].limit(1).select(
        F.lit(unsent).alias("posting_id"), F.lit(True).alias("ok"), F.lit(None).cast("string").alias("error"), "received_at")
    receipt.write.mode("append").parquet(f"{tmp_dir}/delivery_receipts.parquet")
    after = run(DEMO_RUN)
    assert after.where(F.col("id") == unsent).first().sent_to_telegram is True
    assert after.where("NOT sent_to_telegram").count() > 0

    next_day = replace(DEMO_RUN, as_of=dt.date(2026, 2, 28), run_id="r20260228", run_ts=DEMO_RUN.run_ts + dt.timedelta(days=1))
    assert run(next_day).where("NOT sent_to_telegram").count() == 0
