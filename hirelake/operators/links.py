"""Search frontier, result links and link sets.

Search pages are parsed once into small per-page facts (their result links and
counts), so the HTML never travels through a shuffle: the pagination window,
the distinct and the joins against the store all move only these facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import html as H
from ..functions.text import memo
from ..functions.urls import canonical_url, form_encode
from ..sources.tables import spread, stored

RESULT_LINK = H.attr_equals("a", "data-qa", "serp-item__title")

SEARCH_BASE = "https://vakansii.example/search/vacancy"
REGION = 40
PAGES_BY_MODE = {"full": 100, "daily": 1}


def search_frontier(terms: DataFrame, mode: str = "full", base: str = SEARCH_BASE,
                    region: int = REGION) -> DataFrame:
    """One search URL per distinct term and page number, newest postings first.

    ``full`` mode gives pages 0 to 99, ``daily`` only page 0.  The term is form
    encoded; it is neither trimmed nor case-folded.
    """
    pages = PAGES_BY_MODE[mode]
    out = (
        terms.select(F.col("term").alias("keyword")).where(F.col("keyword").isNotNull()).distinct()
        .withColumn("page_number", F.explode(F.sequence(F.lit(0), F.lit(pages - 1))))
    )
    url = F.concat(
        F.lit(f"{base}?text="), form_encode("keyword"), F.lit(f"&area={region}&page="),
        F.col("page_number").cast("string"), F.lit("&order_by=publication_time&search_period=1"),
    )
    return out.select("keyword", F.col("page_number").cast("int"), url.alias("url"))


def _anchor_struct(tag: Column) -> Column:
    href = H.decoded(H.attribute(tag, "href"))
    return F.struct(href.alias("href"))


def _anchors() -> Column:
    clean = H.without_noise(F.col("html"))
    tags = F.filter(H.opening_tags(clean, "a"), lambda t: t.rlike(RESULT_LINK))
    return F.when((F.col("status") == "ok") & F.col("html").isNotNull(), F.transform(tags, _anchor_struct))


def page_facts(search_pages: DataFrame) -> DataFrame:
    """One row per captured search page with its result anchors parsed.

    ``anchors`` lists every result anchor (outside comments and scripts) in
    document order with its decoded href (NULL when absent); ``n_anchors`` and
    ``n_links`` count anchors and anchors with a non-empty href.  Facts that were
    parsed before (see ``stored_facts``) are returned as they are, so every
    operator here takes either captured pages or their facts.
    """
    if "anchors" in search_pages.columns:
        return search_pages
    facts = spread(search_pages).select(
        "crawl_id", "keyword", "page_number", "status", "fetched_at", memo(("anchors",), _anchors).alias("anchors")
    )
    n_links = F.size(F.filter(F.col("anchors"), lambda a: F.coalesce(a["href"] != F.lit(""), F.lit(False))))
    return facts.select(
        "*",
        F.when(F.col("anchors").isNull(), F.lit(0)).otherwise(F.size("anchors")).cast("bigint").alias("n_anchors"),
        F.when(F.col("anchors").isNull(), F.lit(0)).otherwise(n_links).cast("bigint").alias("n_links"),
    )


def stored_facts(search_pages: DataFrame) -> DataFrame:
    """Page facts written once and read back, for jobs that use them more than once; stored facts stay as they are."""
    return search_pages if "anchors" in search_pages.columns else stored(page_facts(search_pages), "page_facts")


def harvest_links(search_pages: DataFrame) -> DataFrame:
    """Every result-link href with its 0-based position among the page's result anchors.

    Only 'ok' pages with HTML count.  Anchors without an href keep their place
    in the numbering but give no row; repeated page rows give repeated links.
    """
    return links_of(page_facts(search_pages))


def links_of(facts: DataFrame) -> DataFrame:
    exploded = facts.select(
        "crawl_id", "keyword", "page_number", "fetched_at", F.posexplode("anchors").alias("pos", "a")
    )
    return exploded.where(F.col("a.href").isNotNull() & (F.col("a.href") != "")).select(
        "crawl_id", "keyword", "page_number", F.col("pos").cast("int"), F.col("a.href").alias("href"), "fetched_at"
    )


def with_stop_flags(facts: DataFrame) -> DataFrame:
    """Mark the pages that end a keyword's crawl.

    A timeout stops it, and so does an 'ok' page without any result anchor
    (the selector wait fails) or, past page 0, one whose anchors all lack an href.
    Errors only skip their own page.
    """
    ok = F.col("status") == "ok"
    stop = (
        (F.col("status") == "timeout")
        | (ok & (F.col("n_anchors") == 0))
        | (ok & (F.col("page_number") > 0) & (F.col("n_links") == 0))
    )
    return facts.withColumn("is_stop", stop)


def kept_page_facts(facts: DataFrame) -> DataFrame:
    """Page facts of the usable pages: 'ok' pages before the first stop page of their keyword.

    The cutoff is a per-(crawl, keyword) minimum computed as a partial
    aggregate, one row per group, then joined back; the facts are a few numbers
    per page, so no shuffle carries HTML and no group has to sit in one task.
    """
    flagged = with_stop_flags(facts)
    cutoffs = flagged.groupBy("crawl_id", "keyword").agg(
        F.min(F.when(F.col("is_stop"), F.col("page_number"))).alias("cutoff")
    )
    return (
        flagged.where(F.col("status") == "ok")
        .join(cutoffs, ["crawl_id", "keyword"], "left")
        .where(F.col("cutoff").isNull() | (F.col("page_number") < F.col("cutoff")))
        .drop("is_stop", "cutoff")
    )


def pagination_cutoff(search_pages: DataFrame) -> DataFrame:
    """Usable search pages per crawl and keyword, with their link counts."""
    kept = kept_page_facts(page_facts(search_pages))
    return kept.select("crawl_id", "keyword", "page_number", "fetched_at", "n_links")


def kept_links(search_pages: DataFrame) -> DataFrame:
    """Links on usable pages, each with its canonical URL (NULL and '' kept here)."""
    return links_of(kept_page_facts(page_facts(search_pages))).withColumn("url", canonical_url("href"))


def _valid_url(c: str = "url") -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def distinct_links(search_pages: DataFrame) -> DataFrame:
    """Per crawl, the distinct canonical links found on usable search pages."""
    return kept_links(search_pages).where(_valid_url()).select("crawl_id", "url").distinct()


def stored_urls(postings: DataFrame) -> DataFrame:
    """Canonical URLs of every stored posting, whatever its date."""
    return postings.select(canonical_url("url").alias("url")).where(_valid_url()).distinct()


def new_links(search_pages: DataFrame, postings: DataFrame) -> DataFrame:
    """Per crawl, the canonical links found that the store does not hold yet."""
    return distinct_links(search_pages).join(stored_urls(postings), "url", "left_anti").select("crawl_id", "url")


def new_detail_pages(search_pages: DataFrame, detail_pages: DataFrame, postings: DataFrame) -> DataFrame:
    """Captured posting pages whose canonical URL is a new link of any crawl.

    All statuses and repeats are kept so that validation sees the failures.  The
    new links are written first: Spark then knows their size and either broadcasts
    them or filters the page scan by them, so known pages' HTML is not shuffled.
    """
    found = new_links(search_pages, postings).select(F.col("url").alias("canonical_url")).distinct()
    new = stored(found, "new_links").where(_valid_url("canonical_url"))
    pages = spread(detail_pages).withColumn("canonical_url", canonical_url("url"))
    return pages.join(new, "canonical_url", "left_semi").select(
        "crawl_id", "url", "status", "html", "fetched_at", "canonical_url"
    )


def link_counts(search_pages: DataFrame) -> DataFrame:
    """Links per page, per (crawl, keyword) and per crawl, with distinct canonical links.

    A usable page without links appears with zero counts.  One rollup computes
    all three levels; the grand total is dropped.
    """
    kept = kept_page_facts(page_facts(search_pages))
    with_href = F.filter("anchors", lambda a: F.coalesce(a["href"] != F.lit(""), F.lit(False)))
    rows = kept.select("crawl_id", "keyword", "page_number", F.explode_outer(with_href).alias("a"))
    rows = rows.withColumn("url", canonical_url(F.col("a.href")))
    counted = rows.rollup("crawl_id", "keyword", "page_number").agg(
        F.count("a").alias("links"),
        F.count_distinct(F.when(_valid_url(), F.col("url"))).alias("distinct_urls"),
        F.grouping_id().alias("_level"),
    )
    return counted.where(F.col("_level") < 7).select(
        "crawl_id", "keyword", "page_number",
        F.col("links").cast("bigint"), F.col("distinct_urls").cast("bigint"),
    )


def keyword_yield(search_pages: DataFrame, postings: DataFrame) -> DataFrame:
    """Per search term: usable pages, links, distinct, new and keyword-unique canonical URLs.

    ``unique_urls`` counts the term's distinct URLs that no other term found.
    The per-URL keyword count works on distinct (keyword, url) pairs, so a
    promoted posting linked from every first page adds one row per keyword, not
    one per link.
    """
    kept = kept_page_facts(page_facts(search_pages))
    pages = kept.groupBy("keyword").agg(F.count("*").alias("pages"))
    links = links_of(kept).withColumn("url", canonical_url("href")).where(_valid_url())
    counts = links.groupBy("keyword").agg(F.count("*").alias("links"))
    pairs = links.select("keyword", "url").distinct()
    per_url = pairs.groupBy("url").agg(F.count("*").alias("n_keywords"))
    known = stored_urls(postings).withColumn("known", F.lit(True))
    flagged = pairs.join(per_url, "url").join(known, "url", "left")
    urls = flagged.groupBy("keyword").agg(
        F.count("*").alias("distinct_urls"),
        F.count_if(F.col("known").isNull()).alias("new_urls"),
        F.count_if(F.col("n_keywords") == 1).alias("unique_urls"),
    )
    out = pages.join(counts, "keyword", "left").join(urls, "keyword", "left")
    return out.select(
        "keyword",
        F.col("pages").cast("bigint"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["links", "distinct_urls", "new_urls", "unique_urls"]],
    )


def search_term_plan(search_pages: DataFrame) -> DataFrame:
    """Search terms in the order in which each adds the most URLs to those before it.

    URLs found by the same set of terms count together, so every step reads a
    small stored table of term sets and not the links.  The steps end when no
    term adds a URL; terms without a row find nothing of their own.
    """
    links = kept_links(search_pages).where(_valid_url())
    by_url = links.groupBy("url").agg(F.array_sort(F.collect_set("keyword")).alias("keywords"))
    term_sets = stored(by_url.groupBy("keywords").agg(F.count("*").alias("urls")), "term_sets")
    taken, plan, covered = [], [], 0
    while True:
        left = term_sets.where(~F.arrays_overlap("keywords", F.lit(taken).cast("array<string>"))) if taken else term_sets
        terms = left.select(F.explode("keywords").alias("keyword"), "urls", (F.size("keywords") == 1).alias("own")).groupBy("keyword").agg(
            F.sum("urls").alias("added"), F.bool_and("own").alias("unshared"))
        ranked = terms.orderBy(F.desc("added"), "keyword").collect()
        if not ranked:
            break
        for place, term in enumerate(ranked):
            # Taking a term lowers the others' counts, except those of terms that share no URL.
            if place and not term.unshared:
                break
            taken.append(term.keyword)
            covered += term.added
            plan.append((len(taken), term.keyword, term.added, covered))
    return search_pages.sparkSession.createDataFrame(plan, "rank int, keyword string, added_urls bigint, covered_urls bigint")


def approx_distinct_links(search_pages: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per search term over all crawls: link rows and a HyperLogLog++ estimate of distinct URLs.

    No pagination cutoff applies.  The sketch is merged map-side, so a term with
    a huge crawl costs a fixed-size register array per task, not a URL set.
    """
    links = harvest_links(search_pages).withColumn("url", canonical_url("href")).where(_valid_url())
    return links.groupBy("keyword").agg(
        F.count("*").cast("bigint").alias("links"),
        F.approx_count_distinct("url", rsd=relative_error).cast("double").alias("approx_urls"),
    )


# ---------------------------------------------------------------- DuckDB statements of the same results
# Each states, in DuckDB SQL over the tables registered as views, what the job of
# the same name returns; the tests compare the two.

# Python's str.isspace() characters, in RE2 syntax.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _canonical_sql(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^{_WS}*$') THEN NULL "
            f"ELSE regexp_replace(split_part({c}, '?', 1), '^{_WS}+|{_WS}+$', '', 'g') END")


_RESULT_ANCHORS = r"""
  SELECT crawl_id, keyword, page_number, status, fetched_at,
         CASE WHEN status = 'ok' AND html IS NOT NULL THEN list_transform(
           list_filter(regexp_extract_all(regexp_replace(html,
             '(?s)<!--.*?(?:-->|$)|<script\b[^>]*>.*?(?:</script\s*>|$)|<style\b[^>]*>.*?(?:</style\s*>|$)', '', 'g'),
             '<[aA]\b[^>]*>'),
             lambda t: regexp_matches(t, '\s(?i:data-qa)\s*=\s*(?:"serp-item__title"|''serp-item__title'')')),
           lambda t: CASE WHEN regexp_matches(t, '\s(?i:href)\s*=\s*"') THEN
             replace(replace(replace(replace(replace(regexp_extract(t, '\s(?i:href)\s*=\s*"([^"]*)"', 1),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') END)
         END AS hrefs
  FROM search_pages
"""

HARVEST_LINKS_SQL = f"""
WITH p AS ({_RESULT_ANCHORS}),
e AS (SELECT crawl_id, keyword, page_number, fetched_at, unnest(hrefs) AS href,
             unnest(generate_series(0, len(hrefs) - 1)) AS pos FROM p WHERE len(hrefs) > 0)
SELECT crawl_id, keyword, page_number, pos::INTEGER AS pos, href, fetched_at FROM e
WHERE href IS NOT NULL AND href <> ''
"""

_KEPT_PAGES = f"""
WITH p AS ({_RESULT_ANCHORS}),
f AS (SELECT *, coalesce(len(hrefs), 0) AS n_anchors,
             coalesce(len(list_filter(hrefs, lambda h: coalesce(h <> '', FALSE))), 0) AS n_links FROM p),
s AS (SELECT *, min(CASE WHEN status = 'timeout' OR (status = 'ok' AND n_anchors = 0)
                            OR (status = 'ok' AND page_number > 0 AND n_links = 0) THEN page_number END)
               OVER (PARTITION BY crawl_id, keyword) AS cutoff FROM f)
SELECT crawl_id, keyword, page_number, fetched_at, n_links::BIGINT AS n_links, hrefs FROM s
WHERE status = 'ok' AND (cutoff IS NULL OR page_number < cutoff)
"""

PAGINATION_CUTOFF_SQL = f"SELECT crawl_id, keyword, page_number, fetched_at, n_links FROM ({_KEPT_PAGES})"

DISTINCT_LINKS_SQL = f"""
SELECT DISTINCT crawl_id, url FROM (
  SELECT crawl_id, {_canonical_sql("href")} AS url FROM (
    SELECT crawl_id, unnest(hrefs) AS href FROM ({_KEPT_PAGES}) WHERE len(hrefs) > 0))
WHERE url IS NOT NULL AND url <> ''
"""

NEW_LINKS_SQL = f"""
SELECT crawl_id, url FROM ({DISTINCT_LINKS_SQL})
WHERE url NOT IN (SELECT {_canonical_sql("url")} FROM postings WHERE {_canonical_sql("url")} IS NOT NULL)
"""
