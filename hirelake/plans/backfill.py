"""Backfill: captured crawls ingested one after another, each into the store that the one before it left.

A crawl's outcome depends on the crawls before it only through the links that
they saved, and a link is saved by the first crawl that has a usable page of it.
So the pages of all waiting crawls are read together, and the number of
Spark jobs does not grow with the number of crawls.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.urls import canonical_url
from ..operators import links, pages, state
from ..sources import files
from ..sources.tables import add_states, read_state, spread, stored, write_state
from . import ingest as _ingest

RUNS = "run int, crawl_id bigint, found_urls bigint, new_urls bigint, saved bigint, failed bigint"


def backfill_crawls(search_pages: DataFrame, detail_pages: DataFrame, postings: DataFrame, city_forms: DataFrame,
                    root: str) -> DataFrame:
    """Ingest every crawl of ``search_pages`` in the order they began; one row of counts per crawl.

    Run n adds its postings to store state n-1 under ``root``, which gives state n;
    its counts follow.  A crawl with counts is finished and skipped on restart; one
    that was stopped before that is run again from the same earlier state, so a
    restart gives the same rows.  Links without a usable page stay new for later crawls.
    """
    spark = postings.sparkSession
    counts_path, store = f"{root}/finished", f"{root}/store"

    def finished() -> DataFrame:
        return spark.read.schema(RUNS).parquet(f"{counts_path}/*") if files.exists(spark, counts_path) else spark.createDataFrame([], RUNS)

    done = {r.crawl_id for r in finished().collect()}
    crawls = search_pages.groupBy("crawl_id").agg(F.min("fetched_at").alias("began"), F.max("fetched_at").alias("ended"))
    waiting = [c for c in crawls.orderBy("began", "crawl_id").collect() if c.crawl_id not in done]
    if not waiting:
        return finished()
    first = len(done) + 1
    base = f"{store}/v{first - 1:08d}" if done else write_state(postings, store, version=0)
    before = read_state(spark, base)
    runs = spark.createDataFrame([(n, c.crawl_id, c.ended) for n, c in enumerate(waiting, first)], "run int, crawl_id bigint, ended timestamp")

    searched = search_pages.where(F.col("crawl_id").isin([c.crawl_id for c in waiting]))
    found = stored(links.distinct_links(searched).join(runs, "crawl_id"), "found_links")
    new = stored(found.join(links.stored_urls(before), "url", "left_anti").withColumnRenamed("url", "canonical_url"), "new_links")
    captured = spread(detail_pages).withColumn("canonical_url", canonical_url("url"))
    verdicts = stored(pages.classify_pages(captured.join(new.select("crawl_id", "canonical_url", "run"), ["crawl_id", "canonical_url"])).select(
        "run", "crawl_id", "url", "status", "fetched_at", "canonical_url", "reason"), "page_verdicts")
    saved_by = stored(verdicts.where("reason IS NULL").groupBy("canonical_url").agg(
        F.min(F.struct("run", "crawl_id")).alias("s")).select("canonical_url", "s.*"), "saved_links")

    def still_new(rows: DataFrame) -> DataFrame:
        """Rows of links that no earlier run has saved."""
        earlier = saved_by.select("canonical_url", F.col("run").alias("saved_run"))
        return rows.join(earlier, "canonical_url", "left").where("saved_run IS NULL OR run <= saved_run")

    still_new(verdicts.where("reason IS NOT NULL")).select(
        "run", "crawl_id", "url", "status", "fetched_at", "canonical_url", "reason",
    ).write.mode("overwrite").partitionBy("run").parquet(f"{root}/quarantine/from{first:08d}")

    chosen = pages.classify_pages(captured.join(saved_by.drop("run"), ["crawl_id", "canonical_url"]))
    assembled, _ = _ingest.split_candidates(chosen, city_forms)
    run_of = saved_by.join(runs, ["run", "crawl_id"]).select(F.col("canonical_url").alias("url"), "run", "ended")
    inserted = stored(state.new_rows(before, assembled, None).join(run_of, "url").withColumn("processed_at", F.col("ended")).drop("ended"), "new_postings")

    per_run = lambda rows, *counts: {r.run: r for r in rows.groupBy("run").agg(*counts).collect()}
    n_found = per_run(found, F.count("*").alias("n"))
    n_new = per_run(still_new(new), F.count("*").alias("n"))
    n_saved = per_run(inserted, F.count("*").alias("n"), F.count_if(F.col("published_at").isNull()).alias("bad_dates"))
    rows = []
    for (run, path), crawl in zip(add_states(inserted, store, base, range(first, first + len(waiting))), waiting):
        count = lambda counts, name="n": counts[run][name] if run in counts else 0
        new_urls, saved = count(n_new), count(n_saved)
        rows.append((run, crawl.crawl_id, count(n_found), new_urls, saved, new_urls - saved))
        files.write_text(spark, f"{path}/_counts.json", json.dumps(
            {"parsed": saved, "saved": saved, "bad_dates": count(n_saved, "bad_dates"), "found": count(n_found), "new": new_urls}))
    spark.createDataFrame(rows, RUNS).coalesce(1).write.mode("overwrite").parquet(f"{counts_path}/run{first:08d}")
    return finished()
