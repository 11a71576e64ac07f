"""Expected values worked out by hand for messages, cleaned postings and the run funnel, and what a resumed job reads."""

import datetime as dt
import json
from pathlib import Path

from hirelake.operators import enrich, links, render, state
from hirelake.plans import digest
from hirelake.plans import queries as q
from hirelake.session import DEMO_RUN, resumable_path
from hirelake.sources.schemas import MODEL_ATTEMPTS, POSTINGS
from hirelake.sources.tables import read_table, store_versions
from hirelake.streaming.jobs import stream_receipts

# A made-up posting.
POSTING = {
    "id": "p1", "url": "https://x.example/vacancy/1", "title": "BI-аналитик (SQL)", "company": "Рога & Ко.", "location": "Казань",
    "salary": "до 90 000 ₽", "salary_range": "", "experience": "1–3 года", "employment_type": None, "schedule": "5/2",
    "working_hours": "8", "work_format": "Удалённо", "published_at": dt.date(2026, 2, 27), "is_relevant": True,
    "sent_to_telegram": False, "summary_duties": "Отчёты\n\n\"SQL-запросы\"", "summary_requirements": "не указано",
    "summary_company": "Делает рога.",
}
MESSAGE = r"""🌐 Город: Казань
📅 Должность: **BI\-аналитик \(SQL\)**
💼 Компания: Рога & Ко\.
💰 ЗП: до 90 000 ₽

🎓 Опыт: 1–3 года
📂 Тип занятости: 
📆 График: 5/2
🕒 Рабочие часы: 8
🏠 Формат работы: Удалённо
📅 Дата публикации: 27\.02\.2026

🧾 Обязанности:
• Отчёты
• SQL\-запросы

🎯 Требования:
Не указано

🏢 О компании:
Делает рога\.

🔎 [Подробнее](https://x.example/vacancy/1)
"""


def test_message_text(spark):
    postings = spark.createDataFrame([tuple(POSTING.get(c) for c in POSTINGS.names)], POSTINGS)
    ready = state.ready_to_publish(postings, DEMO_RUN.as_of)
    assert [r.text for r in render.render_messages(ready).collect()] == [MESSAGE]


def test_funnel_equals_the_single_jobs(spark, sf0001):
    funnel = {r.stage: r.rows for r in q.run_funnel(spark, sf0001).collect()}
    postings = read_table(spark, sf0001, "postings")
    ingested = q.ingest_postings(spark, sf0001)
    kept = q.daily_digest(spark, sf0001).count()
    assert funnel["known"] == postings.count()
    assert funnel["found"] == q.distinct_links(spark, sf0001).select("url").distinct().count()
    assert funnel["new"] == q.new_links(spark, sf0001).select("url").distinct().count()
    added = ingested.join(links.stored_urls(postings), "url", "left_anti")
    assert funnel["saved"] == funnel["parsed"] == added.count()
    assert funnel["bad_dates"] == added.where("published_at IS NULL").count()
    assert funnel["known"] + funnel["saved"] - funnel["purged_irrelevant"] - funnel["purged_stale"] >= kept


def test_a_resumed_stream_reads_only_new_files(spark, sf0001, tmp_dir):
    postings = read_table(spark, sf0001, "postings")
    receipts = read_table(spark, sf0001, "delivery_receipts").coalesce(1)
    receipts.write.parquet(f"{tmp_dir}/delivery_receipts.parquet")
    for _ in range(2):
        stream_receipts(spark, tmp_dir, postings, f"{tmp_dir}/out")
        assert len(store_versions(spark, f"{tmp_dir}/out/store")) == 1
    receipts.write.mode("append").parquet(f"{tmp_dir}/delivery_receipts.parquet")
    stream_receipts(spark, tmp_dir, postings, f"{tmp_dir}/out")
    assert len(store_versions(spark, f"{tmp_dir}/out/store")) == 2
    assert resumable_path(spark, "job", "a") == resumable_path(spark, "job", "a") != resumable_path(spark, "job", "b")


def test_logged_replies_reach_the_store(spark, tmp_dir):
    def logged(posting, task, text):
        body = json.dumps({"candidates": [{"content": {"parts": [{"text": text}]}}]})
        return (f"{posting}-{task}", posting, task, 1, "ok", 200, body, dt.datetime(2026, 2, 27, 9))

    unset = dict.fromkeys(("is_relevant", "summary_duties", "summary_requirements", "summary_company"))
    texts = unset | {"description": "Отчёты"}
    made = [POSTING | texts | {"id": i} for i in ("yes", "no", "silent")]
    made.append(POSTING | texts | {"id": "other day", "published_at": dt.date(2026, 2, 26)})
    postings = spark.createDataFrame([tuple(r.get(c) for c in POSTINGS.names) for r in made], POSTINGS)
    summary = '{"about_company": "О нас", "responsibilities": ["a", "b"], "requirements": []}'
    log = spark.createDataFrame([logged("yes", "relevance", " YES\n"), logged("no", "relevance", "no"), logged("other day", "relevance", "yes"),
                                 logged("yes", "summary", summary), logged("no", "summary", summary)], MODEL_ATTEMPTS)
    resolved = enrich.resolve_attempts(log)

    judged = digest.judge(postings, resolved, enrich.role_text(spark.createDataFrame([("BI",)], "role_name string")), DEMO_RUN, f"{tmp_dir}/judge")
    assert {r.id: r.is_relevant for r in judged.collect()} == {"yes": True, "no": False, "silent": False, "other day": None}
    done = {r.id: (r.summary_company, r.summary_duties, r.summary_requirements)
            for r in digest.summarise(judged, resolved, DEMO_RUN, f"{tmp_dir}/summarise").collect()}
    assert done == {"yes": ("О нас", "a\nb", "Не указано"), "no": (None,) * 3, "silent": (None,) * 3, "other day": (None,) * 3}
