"""Rolling link estimates over made-up crawls, and inference that goes on after a failure."""

import datetime as dt
import os

import duckdb
import pytest

from hirelake.operators import links, rolling
from hirelake.operators.inference import ModelReply, sliced_inference
from hirelake.sources.schemas import SEARCH_PAGES

START = dt.datetime(2026, 2, 1, 6)


def pages(crawls):
    """One page per crawl, listing postings made up for this test; each crawl shares most links with the one before."""
    rows = []
    for n in crawls:
        anchors = "".join(f'<a data-qa="serp-item__title" href="https://v.example/vacancy/{i}?from={n}">x</a>' for i in range(40 * n, 40 * n + 400))
        rows.append((n, "k", 0, "ok", "" if n == 3 else anchors, START + dt.timedelta(hours=60 * n)))
    return rows


def test_rolling_links_merge_saved_crawls(spark, tmp_dir):
    first, all_pages = (spark.createDataFrame(pages(range(n)), SEARCH_PAGES) for n in (5, 9))
    folder = f"{tmp_dir}/summaries"
    early = {r.crawl_id: tuple(r) for r in rolling.rolling_links(rolling.crawl_summaries(first, folder)).collect()}
    saved = set(os.listdir(folder))
    found = rolling.rolling_links(rolling.crawl_summaries(all_pages, folder)).collect()
    assert len(set(os.listdir(folder)) - saved) == 1
    newest = next(iter(set(os.listdir(folder)) - saved))
    assert {r.crawl_id for r in spark.read.parquet(f"{folder}/{newest}").collect()} == {5, 6, 7, 8}
    assert {r.crawl_id: tuple(r) for r in found if r.crawl_id < 5} == early

    with duckdb.connect() as db:
        db.register("search_pages", all_pages.toPandas())
        db.register("distinct_links", links.distinct_links(all_pages).toPandas())
        exact = {r[0]: r[1:] for r in db.sql(rolling.ROLLING_LINKS_SQL).fetchall()}
    assert len(found) == len(exact) == 9
    for r in found:
        time, crawls, urls = exact[r.crawl_id]
        assert (r.crawl_time, r.crawls) == (time, crawls) and abs(r.approx_urls - urls) <= 0.02 * urls


def test_finished_slices_are_not_sent_to_the_model_again(spark, tmp_dir):
    requests = spark.createDataFrame([(f"r{i}", f"p{i}", "relevance", f"prompt {i}") for i in range(40)],
                                     "request_id string, id string, task string, prompt string")
    os.mkdir(f"{tmp_dir}/calls")
    open(f"{tmp_dir}/down", "w").close()

    def logging_model():
        def call(prompt):
            if prompt == "prompt 7" and os.path.exists(f"{tmp_dir}/down"):
                raise SystemExit(1)  # the worker dies, not just the call
            with open(f"{tmp_dir}/calls/{prompt}", "a") as log:
                log.write("x")
            return ModelReply("ok", 200, prompt)
        return call

    with pytest.raises(Exception):
        sliced_inference(requests, logging_model, f"{tmp_dir}/out", slices=8)
    finished = [n for n in os.listdir(f"{tmp_dir}/out") if os.path.exists(f"{tmp_dir}/out/{n}/_SUCCESS")]
    before = {r.body for n in finished for r in spark.read.parquet(f"{tmp_dir}/out/{n}").collect()}
    os.rename(f"{tmp_dir}/down", f"{tmp_dir}/up")
    out = sliced_inference(requests, logging_model, f"{tmp_dir}/out", slices=8)
    assert sorted(r.body for r in out.collect()) == sorted(f"prompt {i}" for i in range(40))
    calls = {name: os.path.getsize(f"{tmp_dir}/calls/{name}") for name in os.listdir(f"{tmp_dir}/calls")}
    assert before and all(calls[prompt] == 1 for prompt in before)
