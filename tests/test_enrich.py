"""Attempt resolution, retry schedule, verdicts and the model-call loop."""

import datetime as dt

from hirelake.operators import enrich, inference
from hirelake.operators.inference import ModelReply, batch_inference, call_with_retries, envelope, retry_rounds
from hirelake.sources.schemas import MODEL_ATTEMPTS

T0 = dt.datetime(2026, 2, 27, 10, 0, tzinfo=dt.timezone.utc)


def log(spark, rid, outcomes, body_text="ok-text"):
    rows = []
    for i, o in enumerate(outcomes, start=1):
        body = envelope(body_text) if o == "ok" else None
        rows.append((rid, "p1", "relevance", i, o, 200 if o == "ok" else 429, body, T0 + dt.timedelta(seconds=10 * i)))
    return rows


def resolved(spark, rows):
    df = spark.createDataFrame(rows, MODEL_ATTEMPTS)
    return {r.request_id: r for r in enrich.resolve_attempts(df).collect()}


def test_resolution_sequences(spark):
    rows = (
        log(spark, "a", ["rate_limited", "network_error", "ok"])
        + log(spark, "b", ["http_error", "ok"])
        + log(spark, "c", ["rate_limited"] * 3)
        + log(spark, "d", ["rate_limited"])
        + log(spark, "a", ["rate_limited"])  # a repeated row counts once
    )
    r = resolved(spark, rows)
    assert (r["a"].final, r["a"].final_attempt, r["a"].reply, r["a"].attempts) == (True, 3, "ok-text", 3)
    assert (r["b"].final_attempt, r["b"].outcome, r["b"].reply, r["b"].attempts) == (1, "http_error", "", 1)
    assert (r["c"].final_attempt, r["c"].reply) == (3, "")
    assert (r["d"].final, r["d"].reply, r["d"].final_attempt) == (False, None, None)


def test_retry_schedule(spark):
    df = spark.createDataFrame(log(spark, "d", ["rate_limited"]) + log(spark, "c", ["rate_limited"] * 3), MODEL_ATTEMPTS)
    rows = enrich.retry_schedule(df).collect()
    assert len(rows) == 1 and rows[0].request_id == "d" and rows[0].next_attempt == 2
    assert rows[0].due_at == (T0 + dt.timedelta(seconds=12)).replace(tzinfo=None)


def test_verdicts(spark):
    pending = spark.createDataFrame(
        [("p1", "t", "d"), ("p2", "t", "d"), ("p3", "", "d"), ("p4", "t", "d")], "id string, title string, description string"
    )
    replies = spark.createDataFrame([("p1", " YES\n"), ("p2", "Yes."), ("p4", "")], "id string, reply string")
    got = {r.id: (r.is_relevant, r.model_failed) for r in enrich.relevance_verdicts(pending, replies).collect()}
    assert got == {"p1": (True, False), "p2": (False, False), "p3": (False, False), "p4": (False, True)}


def test_call_with_retries_stops_on_final():
    answers = iter([ModelReply("rate_limited", 429, None), ModelReply("network_error", None, None), ModelReply("ok", 200, "x")])
    waits = []
    rows = call_with_retries(lambda p: next(answers), "prompt", sleep=waits.append)
    assert [a for a, _, _ in rows] == [1, 2, 3] and waits == [2.0, 4.0]
    rows = call_with_retries(lambda p: ModelReply("http_error", 500, None), "prompt", sleep=waits.append)
    assert len(rows) == 1


def test_batch_inference_with_a_model(spark):
    roles = spark.createDataFrame([("Data Steward",), ("Аналитик данных",), (None,), ("Data Steward",)], "role_name string")
    requests = enrich.relevance_requests(
        spark.createDataFrame([("p1", "Senior Data Steward", "d"), ("p2", "Бухгалтер", "d")], "id string, title string, description string"),
        enrich.role_text(roles),
    )
    prompt = requests.where("id = 'p1'").first().prompt
    assert "- Data Steward\n- Аналитик данных\n\n" in prompt

    def steward_model():
        return lambda prompt: ModelReply("ok", 200, envelope("yes" if 'title: "Senior' in prompt else "no"))

    out = batch_inference(requests, steward_model, partitions=2)
    res = {r.posting_id: r for r in enrich.resolve_attempts(out).collect()}
    assert {k: v.reply for k, v in res.items()} == {"p1": "yes", "p2": "no"}


def test_retry_rounds_make_one_attempt_each(spark):
    attempts = log(spark, "a", ["rate_limited"]) + [("b", "gone", "summary", 1, "network_error", None, None, T0)]
    prompts = spark.createDataFrame([("p1", "relevance", "ask")], "posting_id string, task string, prompt string")

    def busy_model():
        return lambda prompt: ModelReply("rate_limited", 429, None)

    grown = retry_rounds(spark.createDataFrame(attempts, MODEL_ATTEMPTS), prompts, busy_model)
    times = {(r.request_id, r.attempt): (r.outcome, r.attempted_at) for r in grown.collect()}
    start = T0.replace(tzinfo=None)
    assert times == {
        ("a", 1): ("rate_limited", start + dt.timedelta(seconds=10)),
        ("a", 2): ("rate_limited", start + dt.timedelta(seconds=12)),
        ("a", 3): ("rate_limited", start + dt.timedelta(seconds=16)),
        ("b", 1): ("network_error", start),
        ("b", 2): ("other_error", start + dt.timedelta(seconds=2)),
    }


def test_latest_reply_counts_repeated_rows(spark):
    rows = [("x", "p1", "relevance", 1, "ok", 200, envelope("yes"), T0 + dt.timedelta(hours=h)) for h in (0, 2)]
    rows.append(("y", "p1", "relevance", 1, "ok", 200, envelope("no"), T0 + dt.timedelta(hours=1)))
    replies = enrich.latest_replies(enrich.resolve_attempts(spark.createDataFrame(rows, MODEL_ATTEMPTS)), "relevance")
    assert [r.reply for r in replies.collect()] == ["yes"]


def test_summary_with_a_repeated_key(spark):
    pending = spark.createDataFrame([("p1",)], "id string")
    replies = spark.createDataFrame([("p1", '{"about_company": "A", "about_company": "B"}')], "id string, reply string")
    row = enrich.parse_summaries(pending, replies).first()
    assert (row.about_company, row.parse_ok) == ("B", True)


def test_retry_rounds_do_not_gather_prompts_for_a_broadcast(spark, monkeypatch):
    attempts = [(f"r{n}", f"p{n}", "summary", 1, "network_error", None, None, dt.datetime(2026, 2, 1)) for n in range(3)]
    prompts = spark.createDataFrame([(f"p{n}", "summary", "text " * 1000) for n in range(1, 50)], "posting_id string, task string, prompt string")
    plans, store = {}, inference.stored

    def recorded(df, name):
        plans.setdefault(name, df._jdf.queryExecution().executedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(inference, "stored", recorded)
    grown = retry_rounds(spark.createDataFrame(attempts, MODEL_ATTEMPTS), store(prompts, "prompts"),
                                 lambda: lambda prompt: ModelReply("ok", 200, prompt))
    made = {r.request_id: (r.outcome, r.body) for r in grown.where("attempt = 2").collect()}
    assert made == {"r0": ("other_error", None), "r1": ("ok", "text " * 1000), "r2": ("ok", "text " * 1000)}
    joins = [line for line in plans["due_requests"].splitlines() if "LeftOuter" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
