"""Crawl and run metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .links import page_facts
from .pages import valid_pages


def crawl_health(search_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Per crawl, captured search and posting pages counted by outcome.

    Search pages are 'timeout', 'error', 'no_links' (loaded but without a
    result link) or 'ok'; posting pages carry their validation reason or 'ok'.
    """
    search = page_facts(search_pages).select(
        "crawl_id", F.lit("search").alias("source"),
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("n_links") == 0, F.lit("no_links")).otherwise(F.lit("ok")).alias("outcome"),
        "fetched_at",
    )
    detail = valid_pages(detail_pages).select(
        "crawl_id", F.lit("detail").alias("source"), F.coalesce("reason", F.lit("ok")).alias("outcome"), "fetched_at"
    )
    return search.unionByName(detail).groupBy("crawl_id", "source", "outcome").agg(
        F.count("*").cast("bigint").alias("pages"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )



# ---------------------------------------------------------------- DuckDB statements of the same results
# States, in DuckDB SQL over the tables registered as views, what crawl_health returns.

_NOISE_SQL = r"(?s)<!--.*?(?:-->|$)|<script\b[^>]*>.*?(?:</script\s*>|$)|<style\b[^>]*>.*?(?:</style\s*>|$)"
_TITLE_SQL = r"""<(?i:h1)\b[^>]*?\s(?i:data-qa)\s*=\s*(?:"vacancy-title"|''vacancy-title'')[^>]*>"""


def _crawl_health_sql() -> str:
    from .links import _RESULT_ANCHORS

    return f"""
WITH s AS (
  SELECT crawl_id, 'search' AS source,
         CASE WHEN status <> 'ok' THEN status
              WHEN coalesce(len(list_filter(hrefs, lambda h: coalesce(h <> '', FALSE))), 0) = 0 THEN 'no_links'
              ELSE 'ok' END AS outcome,
         fetched_at
  FROM ({_RESULT_ANCHORS})),
d AS (
  SELECT crawl_id, 'detail' AS source,
         CASE WHEN status <> 'ok' THEN status
              WHEN html IS NULL OR NOT regexp_matches(regexp_replace(html, '{_NOISE_SQL}', '', 'g'), '{_TITLE_SQL}')
              THEN 'no_title' ELSE 'ok' END AS outcome,
         fetched_at
  FROM detail_pages)
SELECT crawl_id, source, outcome, count(*)::BIGINT AS pages, min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM (SELECT * FROM s UNION ALL SELECT * FROM d)
GROUP BY ALL
"""


CRAWL_HEALTH_SQL = _crawl_health_sql()
