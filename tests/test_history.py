"""Store history, repeated offers, site changes, reused replies, term plans, reposts and backfills on small invented rows."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from hirelake.operators import enrich, history, links, reposts
from hirelake.plans import backfill
from hirelake.sources.schemas import (CITY_FORMS, DETAIL_PAGES, MODEL_ATTEMPTS, MODEL_REQUESTS, OUTBOX_MESSAGES, POSTINGS,
                                      SEARCH_PAGES, STORE_STATES)
from hirelake.sources.tables import read_state, store_versions


def at(day, hour=0):
    return dt.datetime(2026, 2, day, hour)


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def state_row(run, id_, relevant=None, summary=None, sent=False):
    return {"run_ts": at(run), "id": id_, "is_relevant": relevant, "summary_duties": summary, "summary_requirements": summary,
            "summary_company": summary, "sent_to_telegram": sent}


def test_store_history(spark):
    rows = [
        state_row(1, "a"), state_row(2, "a", True), state_row(2, "a", True), state_row(3, "a", True, "s"), state_row(4, "a", True, "s", True),
        state_row(5, "a", True, "s", True),
        state_row(1, "b", False), state_row(4, "b"), state_row(4, "b", False),
        state_row(5, "c"),
        state_row(2, "d", True), state_row(4, "d", True), state_row(5, "d", True),
    ]
    got = {r.id: tuple(r)[1:] for r in history.store_history(frame(spark, STORE_STATES, rows)).collect()}
    assert got == {
        "a": (["unjudged", "relevant", "summarised", "sent"], 0, 0, at(1)),
        "b": (["irrelevant", "absent", "irrelevant", "absent"], 2, 1, at(1)),
        "c": (["unjudged"], 0, 0, at(5)),
        "d": (["relevant", "absent", "relevant"], 1, 1, at(2)),
    }
    assert history.store_history(frame(spark, STORE_STATES, [])).count() == 0


def test_first_offers(spark):
    rows = [dict(run_ts=at(day), id=i, chat_id=chat, text=text, parse_mode="M")
            for day, i, chat, text in [(2, "a", "@c", "reworded"), (1, "a", "@c", " first\n"), (1, "a", "@c", " first\n"), (1, "a", "@d", "A"), (3, "b", "@c", "x")]]
    first = history.first_offers(frame(spark, OUTBOX_MESSAGES, rows))
    expected = {(at(1), "a", "@c", " first\n", "M"), (at(3), "b", "@c", "x", "M")}
    assert {tuple(r) for r in first.collect()} == expected
    assert {tuple(r) for r in history.first_offers(first).collect()} == expected


def test_reused_replies(spark):
    def attempt(request, number, outcome, text, hour):
        body = json.dumps({"candidates": [{"content": {"parts": [{"text": text}]}}]}) if text is not None else None
        return {"request_id": request, "posting_id": "p", "task": "relevance", "attempt": number, "outcome": outcome, "body": body, "attempted_at": at(1, hour)}

    prompts = {"old": "same", "newer": "same", "blank": "same", "open": "same", "limited": "same", "spaced": "same ", "failed": "same", "other": "x"}
    requests = [{"request_id": r, "posting_id": f"p-{r}", "task": "relevance", "prompt": p} for r, p in prompts.items()]
    requests.append({"request_id": "summary", "posting_id": "p", "task": "summary", "prompt": "same"})
    attempts = [attempt("old", 1, "ok", "no", 1), attempt("newer", 1, "rate_limited", None, 1), attempt("newer", 2, "ok", " yes ", 2),
                attempt("old", 2, "ok", "late", 9), attempt("blank", 1, "ok", " \n", 5), attempt("limited", 1, "rate_limited", None, 1),
                attempt("failed", 1, "http_error", None, 1), attempt("unknown", 1, "ok", "yes", 8)]
    got = enrich.reuse_replies(frame(spark, MODEL_REQUESTS, requests), frame(spark, MODEL_ATTEMPTS, attempts + attempts[:2]))
    assert {tuple(r) for r in got.collect()} == {
        ("open", "p-open", "relevance", "newer", " yes "), ("limited", "p-limited", "relevance", "newer", " yes ")}


def search_page(keyword, urls, crawl=1, day=1):
    anchors = "".join(f'<a data-qa="serp-item__title" href="{u}?from=search">x</a>' for u in urls)
    return {"crawl_id": crawl, "keyword": keyword, "page_number": 0, "status": "ok", "html": anchors, "fetched_at": at(day)}


def test_search_term_plan_is_greedy(spark):
    draw = random.Random(5)
    found = {f"term {k}": {f"u{draw.randrange(30)}" for _ in range(draw.randrange(1, 9))} for k in range(12)}
    found |= {"alone": {"own1", "own2"}, "Alone": {"own3", "own4"}}
    got = links.search_term_plan(frame(spark, SEARCH_PAGES, [search_page(k, sorted(u)) for k, u in found.items()] * 2))
    expected, covered = [], set()
    while any(u - covered for u in found.values()):
        keyword = min(found, key=lambda k: (-len(found[k] - covered), k))
        added = len(found[keyword] - covered)
        covered |= found[keyword]
        expected.append((len(expected) + 1, keyword, added, len(covered)))
    assert [tuple(r) for r in got.orderBy("rank").collect()] == expected


def test_repost_groups_match_a_full_comparison(spark):
    draw = random.Random(3)
    texts = [[f"w{draw.randrange(40)}" for _ in range(draw.choice([2, 3, 12, 30, 60]))] for _ in range(25)]
    for base in list(texts):
        for _ in range(2):
            near = list(base)
            for _ in range(draw.randrange(3)):
                near[draw.randrange(len(near))] = f"w{draw.randrange(40)}"
            texts.append(near)
    rows = [{"id": f"{n:03}", "company": draw.choice([" Рога", "РОГА ", "Копыта"]), "description": "\n ".join(t).upper()} for n, t in enumerate(texts)]

    runs = {r["id"]: {tuple(t[i:i + 3]) for i in range(len(t) - 2)} for r, t in zip(rows, texts)}
    company = {r["id"]: r["company"].strip().lower() for r in rows}
    group = {i: i for i in runs}
    for a in runs:
        for b in runs:
            same = len(runs[a] & runs[b])
            if a < b and company[a] == company[b] and same and same * 10 >= len(runs[a] | runs[b]) * 8:
                least, other = sorted((group[a], group[b]))
                group = {i: least if g == other else g for i, g in group.items()}
    members = list(group.values())
    expected = {(i, g, members.count(g)) for i, g in group.items() if members.count(g) > 1}
    got = {tuple(r) for r in reposts.repost_groups(frame(spark, POSTINGS, rows)).collect()}
    assert got == expected and len(expected) > 10


def test_texts_of_the_same_sentences_leave_few_pairs(spark, monkeypatch):
    draw = random.Random(5)
    sentences = [" ".join(f"w{draw.randrange(200)}" for _ in range(8)) for _ in range(25)]
    texts = [". ".join(draw.sample(sentences, 9)) for _ in range(300)]
    rows = [{"id": f"{n:03}{again}", "company": "A", "description": t.split(" ", 1)[1] if again == "b" else t}
            for n, t in enumerate(texts) for again in "ab"]
    written = {}
    store = reposts.stored
    monkeypatch.setattr(reposts, "stored", lambda df, name: written.setdefault(name, store(df, name)))
    groups = {r.id: r.group_id for r in reposts.repost_groups(frame(spark, POSTINGS, rows)).collect()}
    assert all(groups[f"{n:03}a"] == groups[f"{n:03}b"] for n in range(300))
    assert written["close_texts"].count() < 600  # of 179,700 pairs, nearly all with some runs in common


def detail_page(url, title, day, crawl=1, salary="", description="Много  работы"):
    html = (f'<h1 data-qa="vacancy-title">{title}</h1><span data-qa="vacancy-salary-compensation-type-net">{salary}</span>'
            f'<div data-qa="vacancy-description">{description}</div>')
    return {"crawl_id": crawl, "url": url, "status": "ok", "html": html if title else "<p>captcha</p>", "fetched_at": at(day)}


def test_posting_changes(spark):
    unset = {c: "Не указано" for c in ("company", "location", "salary_range", "experience", "employment_type", "working_hours", "work_format", "skills", "published_date")}
    posting = unset | {"id": "p", "url": "https://x.example/vacancy/1", "title": "Аналитик", "salary": "", "description": "Много работы",
                       "schedule": "NaN", "processed_at": at(5)}
    pages = [detail_page("https://x.example/vacancy/1?a=1", t, day) for t, day in [("Раньше", 4), ("Между", 6), ("Старший аналитик", 7), ("", 8)]]
    args = frame(spark, POSTINGS, [posting, posting | {"id": "q", "url": "https://x.example/vacancy/2"}]), frame(spark, CITY_FORMS, [])
    got = {(r.id, r.field): (r.stored_value, r.captured_value, r.captured_at) for r in history.posting_changes(frame(spark, DETAIL_PAGES, pages * 2), *args).collect()}
    assert got[("p", "title")] == ("Аналитик", "Старший аналитик", at(7))
    assert {i for i, _ in got} == {"p"} and ("p", "description") not in got and ("p", "company") not in got


@pytest.fixture()
def crawls(spark):
    links_ = [f"https://x.example/vacancy/{n}" for n in range(5)]
    search = frame(spark, SEARCH_PAGES, [search_page("a", links_[:3], crawl=7, day=1), search_page("a", links_[1:], crawl=3, day=2),
                                         search_page("a", [], crawl=5, day=3)])
    pages = frame(spark, DETAIL_PAGES, [detail_page(links_[1], "A", 1, crawl=7), detail_page(links_[2], "", 1, crawl=7),
                                        detail_page(links_[2], "B", 2, crawl=3), detail_page(links_[3], "C", 2, crawl=3)])
    stored = frame(spark, POSTINGS, [{"id": "p", "url": links_[0], "processed_at": at(1)}])
    return search, pages, stored, frame(spark, CITY_FORMS, [])


def test_backfill_resumes_after_any_run(crawls, tmp_dir):
    search, pages, stored, cities = crawls
    expected = [(1, 7, 3, 2, 1, 1), (2, 3, 4, 3, 2, 1), (3, 5, 0, 0, 0, 0)]
    first = backfill.backfill_crawls(search.where(F.col("crawl_id") == 7), pages, stored, cities, tmp_dir)
    assert [tuple(r) for r in first.collect()] == expected[:1]
    for _ in range(2):
        got = backfill.backfill_crawls(search, pages, stored, cities, tmp_dir)
        assert [tuple(r) for r in got.orderBy("run").collect()] == expected


def test_backfill_takes_no_more_jobs_for_more_crawls(spark, tmp_dir):
    def jobs(crawls, root):
        links_ = [f"https://x.example/vacancy/{n}" for n in range(crawls + 1)]
        search = frame(spark, SEARCH_PAGES, [search_page("a", links_[n:n + 2], crawl=n, day=n + 1) for n in range(crawls)])
        pages = frame(spark, DETAIL_PAGES, [detail_page(links_[n + k], "A", n + 1, crawl=n) for n in range(crawls) for k in (0, 1)])
        spark.sparkContext.setJobGroup(root, root)
        try:
            got = backfill.backfill_crawls(search, pages, frame(spark, POSTINGS, []), frame(spark, CITY_FORMS, []), root).collect()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert sorted(tuple(r)[2:] for r in got) == [(2, 1, 1, 0)] * (crawls - 1) + [(2, 2, 2, 0)]
        states = [read_state(spark, path).count() for _, path in store_versions(spark, f"{root}/store")]
        assert states[-crawls:] == list(range(2, crawls + 2))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(root))

    assert jobs(9, f"{tmp_dir}/nine") <= jobs(2, f"{tmp_dir}/two") + 3
