"""How many postings the site lists over several crawls, from one small summary per crawl."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import files
from . import links

# Size of a summary: 2**16 counters keep the estimate within about 0.4% of the count (one standard error).
SKETCH_BITS = 16
SUMMARIES = "crawl_id bigint, crawl_time timestamp, urls binary"


def crawl_summaries(search_pages: DataFrame, folder: str) -> DataFrame:
    """A saved distinct-count sketch of the links of each crawl; only crawls without one are read.

    ``folder`` keeps the summaries from call to call.  A crawl is summarised once,
    so call it when its pages are complete.
    """
    spark = search_pages.sparkSession

    def saved() -> DataFrame:
        return spark.read.schema(SUMMARIES).parquet(f"{folder}/*") if files.exists(spark, folder) else spark.createDataFrame([], SUMMARIES)

    new = search_pages.join(saved().select("crawl_id"), "crawl_id", "left_anti")
    if not new.isEmpty():
        facts = links.stored_facts(new)
        times = facts.groupBy("crawl_id").agg(F.min("fetched_at").alias("crawl_time"))
        sketches = links.distinct_links(facts).groupBy("crawl_id").agg(F.hll_sketch_agg("url", SKETCH_BITS).alias("urls"))
        times.join(sketches, "crawl_id", "left").write.parquet(f"{folder}/{uuid.uuid4().hex[:12]}")
    return saved()


def rolling_links(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per crawl, the crawls in the ``days`` up to it and an estimate of the distinct posting links they found together.

    Sketches of the crawls in a window are merged; a link found by several counts
    once.  Crawls are matched by the days on which they count, not all with all.
    """
    own = summaries.select("crawl_id", "crawl_time", F.to_date("crawl_time").alias("day"))
    earlier = summaries.select(
        F.col("crawl_time").alias("earlier_time"), "urls",
        F.explode(F.sequence(F.to_date("crawl_time"), F.date_add(F.to_date("crawl_time"), days))).alias("day"))
    within = (F.col("earlier_time") <= F.col("crawl_time")) & (F.col("earlier_time") > F.col("crawl_time") - F.make_dt_interval(F.lit(days)))
    merged = own.join(earlier, "day").where(within).groupBy("crawl_id", "crawl_time").agg(
        F.count("*").alias("crawls"), F.hll_union_agg("urls").alias("urls"))
    return merged.select("crawl_id", "crawl_time", "crawls",
                         F.coalesce(F.hll_sketch_estimate("urls"), F.lit(0)).cast("double").alias("approx_urls"))


# Exact counts of the same windows, as a DuckDB statement over the links of `distinct_links` and `search_pages`.
ROLLING_LINKS_SQL = """
WITH crawls AS (SELECT crawl_id, min(fetched_at) AS crawl_time FROM search_pages GROUP BY crawl_id)
SELECT a.crawl_id, a.crawl_time, count(DISTINCT b.crawl_id) AS crawls, count(DISTINCT l.url) AS urls
FROM crawls a JOIN crawls b ON b.crawl_time <= a.crawl_time AND b.crawl_time > a.crawl_time - INTERVAL 7 DAY
LEFT JOIN distinct_links l ON l.crawl_id = b.crawl_id GROUP BY a.crawl_id, a.crawl_time
"""
