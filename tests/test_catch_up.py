"""Catching up missed days, refreshing stored fields and tracing links; the hand-made pages and postings are invented."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelake.operators import trace
from hirelake.plans import catch_up, digest
from hirelake.plans import queries as q
from hirelake.session import DEMO_RUN
from hirelake.sources.schemas import DELIVERY_RECEIPTS, DETAIL_PAGES, POSTINGS, SEARCH_PAGES

SITE = "https://jobs.example/vacancy/"
DAY = dt.date(2026, 2, 27)


def at(hour):
    return dt.datetime(2026, 2, 27, hour)


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def search_page(keyword, hour, *urls):
    links = "".join(f'<a data-qa="serp-item__title" href="{u}">x</a>' for u in urls)
    return {"crawl_id": 1, "keyword": keyword, "page_number": 0, "status": "ok", "html": links, "fetched_at": at(hour)}


def detail_page(number, hour, title, status="ok"):
    html = f'<h1 data-qa="vacancy-title">{title}</h1>' if title else "<p>captcha</p>"
    return {"crawl_id": 1, "url": f"{SITE}{number}?from=search", "status": status, "html": html, "fetched_at": at(hour)}


def posting(number, **values):
    ready = {"is_relevant": True, "published_at": DAY, "summary_duties": "a", "summary_requirements": "b", "summary_company": "c"}
    return {"id": str(number), "url": f"{SITE}{number}", "title": "old", "salary": "old", "sent_to_telegram": False} | ready | values


def test_posting_trace(spark):
    rows = {"sent": {"is_relevant": False}, "irrelevant": {"is_relevant": False, "published_at": None}, "undated": {"published_at": None},
            "missed": {"published_at": dt.date(2026, 2, 26), "is_relevant": None}, "unjudged": {"is_relevant": None, "summary_duties": None},
            "unsummarised": {"summary_company": None}, "refused": {}, "ready": {}}
    stored = [posting(i, **values) for i, values in enumerate(rows.values())] + [posting("0b", url=f"{SITE}7?x=1", is_relevant=None)]
    receipts = [{"posting_id": "0", "ok": True}, {"posting_id": "5", "ok": False}, {"posting_id": "6", "ok": False}, {"posting_id": "7", "ok": None}]
    captures = [detail_page(8, 1, "T"), detail_page(8, 2, None), detail_page(9, 1, None), detail_page(9, 1, "T", "timeout")]
    urls = [f"{SITE}{i}?a={i}" for i in range(11)]
    found = frame(spark, SEARCH_PAGES, [search_page("b", 3, *urls), search_page("a", 2, urls[3]), search_page("a", 2, urls[3])])
    got = {r.url: r for r in trace.posting_trace(found, frame(spark, DETAIL_PAGES, captures), frame(spark, POSTINGS, stored),
                                                 frame(spark, DELIVERY_RECEIPTS, receipts), DAY).collect()}
    expected = [*rows, "captured", "unusable", "not_captured"]
    expected[7] = "unjudged"  # of two stored rows with this link, the earlier outcome counts
    assert [got[f"{SITE}{i}"].outcome for i in range(11)] == expected and len(got) == 11
    assert (got[f"{SITE}3"].keywords, got[f"{SITE}3"].first_seen.hour) == (["a", "b"], 2)


def test_missed_days_are_published_before_the_purge_and_resumed(spark, data_root, tmp_path, monkeypatch):
    folder = str(data_root / "sf0.01")
    tables = [q._t(spark, folder, name) for name in ("postings", "model_attempts", "delivery_receipts")]

    def run(root):
        return catch_up.catch_up_digests(*tables, q._roles(spark, folder), DEMO_RUN, str(root))

    publish, calls = digest.publish, []

    def stops_at_the_fourth_day(*args):
        calls.append(args[1].as_of)
        if len(calls) == 4:
            raise InterruptedError
        return publish(*args)

    monkeypatch.setattr(digest, "publish", stops_at_the_fourth_day)
    with pytest.raises(InterruptedError):
        run(tmp_path)
    messages = run(tmp_path)
    assert calls[4] == calls[3] and calls[:3] == sorted(calls[:3]) and len(set(calls)) == len(calls) - 1
    assert messages.count() == messages.select("id").distinct().count()

    for day in messages.select("day").distinct().orderBy(F.desc("day")).limit(2).collect():
        spark.conf.set("hirelake.run.as_of", str(day.day))
        try:
            alone = digest.daily_digest(*tables, q._roles(spark, folder), q.run_params(spark), *(str(tmp_path / f"{day.day}{part}") for part in "abc"))
        finally:
            spark.conf.unset("hirelake.run.as_of")
        assert {tuple(r) for r in alone.outbox.collect()} == {tuple(r)[1:] for r in messages.where(F.col("day") == day.day).collect()}
    kept = q.read_state(spark, f"{tmp_path}/store/v00000002")
    assert messages.join(kept, "id", "left_anti").isEmpty() and kept.where("is_relevant IS NOT TRUE").isEmpty()
