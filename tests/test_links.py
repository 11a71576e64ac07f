"""Result links, pagination and link sets on hand-built search pages."""

import datetime as dt

from hirelake.operators import links
from hirelake.sources.schemas import DETAIL_PAGES, POSTINGS, SEARCH_PAGES

AT = dt.datetime(2026, 2, 27, 8, 0, tzinfo=dt.timezone.utc)


def page(*hrefs):
    """A search page with result anchors; None gives an anchor without href."""
    parts = ['<!-- <a data-qa="serp-item__title" href="/vacancy/0">old</a> -->',
             '<script>var s = \'<a data-qa="serp-item__title" href="/vacancy/9">\';</script>']
    for h in hrefs:
        if h is None:
            parts.append('<a data-qa="serp-item__title" class="title">x</a>')
        else:
            parts.append(f'<a target="_blank" href="{h}" data-qa="serp-item__title">x</a>')
        parts.append('<a data-qa="serp-item__employer" href="/employer/x">e</a>')
    return "<html><body>" + "".join(parts) + '<a href="?page=2">next</a></body></html>'


def pages_df(spark, rows):
    data = [(1, kw, n, status, html, AT + dt.timedelta(minutes=n)) for kw, n, status, html in rows]
    return spark.createDataFrame(data, SEARCH_PAGES)


def kept(spark, rows):
    return sorted(r.page_number for r in links.pagination_cutoff(pages_df(spark, rows)).collect())


def test_pagination_sequences(spark):
    a = page("https://v.example/vacancy/1")
    assert kept(spark, [("k", 0, "ok", a), ("k", 1, "error", None), ("k", 2, "ok", a), ("k", 3, "timeout", None), ("k", 4, "ok", a)]) == [0, 2]
    assert kept(spark, [("k", 0, "ok", page()), ("k", 1, "ok", a)]) == []
    assert kept(spark, [("k", 0, "ok", page(None)), ("k", 1, "ok", a)]) == [0, 1]
    assert kept(spark, [("k", 0, "ok", a), ("k", 1, "ok", page(None)), ("k", 2, "ok", a)]) == [0]
    assert kept(spark, [("k", 0, "ok", None), ("k", 1, "ok", a)]) == []


def test_harvest_positions_and_entities(spark):
    html = page(None, "https://v.example/vacancy/2?q=a&amp;b=1", " https://v.example/vacancy/3?utm=x ", "")
    rows = links.harvest_links(pages_df(spark, [("k", 0, "ok", html), ("k", 0, "ok", html)])).collect()
    got = sorted((r.pos, r.href) for r in rows)
    assert got == sorted([(1, "https://v.example/vacancy/2?q=a&b=1"), (2, " https://v.example/vacancy/3?utm=x ")] * 2)


def test_distinct_and_new_links(spark):
    p0 = page("https://v.example/vacancy/1?x=1", "https://v.example/vacancy/2#top", "https://v.example/vacancy/2/")
    p1 = page("https://v.example/vacancy/1", "?only-query")
    sp = pages_df(spark, [("a", 0, "ok", p0), ("b", 0, "ok", p1)])
    got = sorted(r.url for r in links.distinct_links(sp).collect())
    assert got == ["https://v.example/vacancy/1", "https://v.example/vacancy/2#top", "https://v.example/vacancy/2/"]
    stored = spark.createDataFrame(
        [("x", "https://v.example/vacancy/1?legacy=1") + (None,) * 20], POSTINGS
    )
    new = sorted(r.url for r in links.new_links(sp, stored).collect())
    assert new == ["https://v.example/vacancy/2#top", "https://v.example/vacancy/2/"]


def test_link_counts_levels(spark):
    sp = pages_df(spark, [("a", 0, "ok", page("https://v.example/vacancy/1", "https://v.example/vacancy/1?x")),
                          ("a", 1, "ok", page(None, "https://v.example/vacancy/2"))])
    rows = {(r.keyword, r.page_number): (r.links, r.distinct_urls) for r in links.link_counts(sp).collect()}
    assert rows[("a", 0)] == (2, 1)
    assert rows[("a", 1)] == (1, 1)
    assert rows[("a", None)] == (3, 2)
    assert rows[(None, None)] == (3, 2)


def test_search_frontier(spark):
    terms = spark.createDataFrame([("C++ & Аналитик",), ("C++ & Аналитик",), ("ML",)], "term string")
    out = links.search_frontier(terms, "daily").collect()
    assert len(out) == 2
    url = [r.url for r in out if r.keyword == "ML"][0]
    assert url == ("https://vakansii.example/search/vacancy?text=ML&area=40&page=0"
                   "&order_by=publication_time&search_period=1")
    assert links.search_frontier(terms, "full").count() == 200
    enc = [r.url for r in out if r.keyword != "ML"][0]
    assert "text=C%2B%2B+%26+%D0%90%D0%BD%D0%B0%D0%BB%D0%B8%D1%82%D0%B8%D0%BA&" in enc


def vacancy(n):
    return f"https://v.example/vacancy/{n}"


def stored_posting(spark, url):
    return spark.createDataFrame([("x", url) + (None,) * 20], POSTINGS)


def test_keyword_yield(spark):
    sp = pages_df(spark, [("a", 0, "ok", page(vacancy(1), vacancy(1) + "?x", vacancy(2))), ("a", 1, "ok", page(vacancy(3), "?none")),
                          ("b", 0, "ok", page(vacancy(2), vacancy(4))), ("b", 1, "timeout", None), ("b", 2, "ok", page(vacancy(5))),
                          ("c", 0, "ok", page(None)), ("d", 0, "error", None)])
    got = {r.keyword: tuple(r)[1:] for r in links.keyword_yield(sp, stored_posting(spark, vacancy(1) + "?legacy")).collect()}
    # pages, links, distinct, new and unshared URLs
    assert got == {"a": (2, 4, 3, 2, 2), "b": (1, 2, 2, 2, 1), "c": (1, 0, 0, 0, 0)}


def test_approximate_distinct_links(spark):
    sp = pages_df(spark, [("a", n, "ok", page(*[vacancy(i) for i in range(n * 10, n * 10 + 20)])) for n in range(20)] + [("b", 0, "ok", page(vacancy(1)))])
    got = {r.keyword: (r.links, r.approx_urls) for r in links.approx_distinct_links(sp).collect()}
    assert got["b"] == (1, 1.0) and got["a"][0] == 400 and abs(got["a"][1] - 210) <= 10


def test_pages_of_new_links_keep_failures_and_repeats(spark):
    sp = pages_df(spark, [("a", 0, "ok", page(vacancy(1), vacancy(2)))])
    captured = [(1, vacancy(1), "ok", "known", AT), (1, vacancy(2) + "?a", "ok", "new", AT), (2, vacancy(2) + "?a", "timeout", None, AT),
                (1, vacancy(2) + "?a", "ok", "new", AT), (1, vacancy(3), "ok", "never linked", AT)]
    got = links.new_detail_pages(sp, spark.createDataFrame(captured, DETAIL_PAGES), stored_posting(spark, vacancy(1))).collect()
    assert sorted((r.crawl_id, r.status, r.html, r.canonical_url) for r in got) == [
        (1, "ok", "new", vacancy(2)), (1, "ok", "new", vacancy(2)), (2, "timeout", None, vacancy(2))]
