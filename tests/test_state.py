"""Posting-store transitions on a small hand-built store, one row per state."""

import datetime as dt

from pyspark.sql import functions as F

from hirelake import NS
from hirelake.operators import state
from hirelake.sources.schemas import ASSEMBLED, POSTINGS

AS_OF = dt.date(2026, 2, 27)
TODAY = dt.datetime(2026, 2, 27, 9, 0, tzinfo=dt.timezone.utc)
MIDNIGHT = dt.datetime(2026, 2, 27, 0, 0, tzinfo=dt.timezone.utc)
YESTERDAY = dt.datetime(2026, 2, 26, 9, 0, tzinfo=dt.timezone.utc)


def posting(i, published, processed, relevant, summaries, sent):
    duties, reqs, company = summaries
    return (
        f"id{i}", f"https://x.example/vacancy/{i}", "t", "c", "l", "s", "r", "d", "e", "m", "g", "h", "f", "k",
        "p", published, processed, relevant, duties, reqs, company, sent,
    )


ALL = ("a", "b", "c")
NONE = (None, None, None)
ONE_NULL = ("a", None, "c")
ALL_NS = (NS, NS, NS)
D0, D1 = AS_OF, AS_OF - dt.timedelta(days=1)

ROWS = [
    posting(1, D0, TODAY, None, NONE, False),
    posting(2, D1, TODAY, None, NONE, False),
    posting(3, D0, TODAY, False, NONE, False),
    posting(4, D0, TODAY, True, ONE_NULL, False),
    posting(5, D0, MIDNIGHT, True, ALL, False),
    posting(6, D0, TODAY, True, ALL_NS, False),
    posting(7, D0, TODAY, True, ALL, True),
    posting(8, D1, YESTERDAY, True, ALL, False),
    posting(9, D1, YESTERDAY, True, ALL, True),
    posting(10, None, TODAY, None, NONE, False),
]


def store(spark):
    return spark.createDataFrame(ROWS, POSTINGS)


def ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_selections(spark):
    s = store(spark)
    assert ids(state.pending_relevance(s, AS_OF)) == ["id1"]
    assert ids(state.pending_summary(s, AS_OF)) == ["id4"]
    assert ids(state.ready_to_publish(s, AS_OF)) == ["id5", "id6"]


def test_purges(spark):
    s = store(spark)
    assert ids(state.purge_irrelevant(s)) == ["id4", "id5", "id6", "id7", "id8", "id9"]
    assert "id8" not in ids(state.purge_stale(s, AS_OF))
    assert "id9" in ids(state.purge_stale(s, AS_OF))
    purged = state.purge_store(s, AS_OF)
    assert ids(purged) == ["id4", "id5", "id6", "id7", "id9"]
    assert ids(state.purge_store(purged, AS_OF)) == ids(purged)


def test_updates_do_not_multiply(spark):
    s = store(spark)
    verdicts = spark.createDataFrame([("id1", True), ("id1", True), ("nope", True)], "id string, is_relevant boolean")
    out = state.apply_verdicts(s, verdicts)
    assert out.count() == s.count()
    assert out.where("id = 'id1'").first().is_relevant is True
    assert ids(out.where(F.col("is_relevant").isNull())) == ["id10", "id2"]

    summaries = spark.createDataFrame(
        [("id4", "co", ["x", "y"], [NS])], "id string, about_company string, responsibilities array<string>, requirements array<string>"
    )
    row = state.apply_summaries(s, summaries).where("id = 'id4'").first()
    assert (row.summary_duties, row.summary_requirements, row.summary_company) == ("x\ny", NS, "co")


def test_mark_sent(spark):
    s = store(spark)
    receipts = spark.createDataFrame(
        [("id5", False), ("id5", True), ("id6", None), ("id6", False), ("gone", True), ("id7", False)],
        "posting_id string, ok boolean",
    )
    out = state.mark_sent(s, receipts)
    sent = ids(out.where("sent_to_telegram"))
    assert sent == ["id5", "id7", "id9"]
    assert ids(state.mark_sent(out, receipts).where("sent_to_telegram")) == sent


def test_insert_new_keeps_stored_rows_and_first_capture(spark):
    s = store(spark)
    t0 = dt.datetime(2026, 2, 27, 8, 0, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2026, 2, 27, 9, 0, tzinfo=dt.timezone.utc)

    def rec(url, title, at):
        return (url, title, "c", "l", "s", "r", "d", "e", "m", "g", "h", "f", "k", "p", AS_OF, at)

    batch = spark.createDataFrame(
        [
            rec("https://x.example/vacancy/1", "changed", t0),  # already stored
            rec("https://x.example/vacancy/77", "late", t1),
            rec("https://x.example/vacancy/77", "early", t0),
            rec("https://x.example/vacancy/77", "early", t0),
            rec(None, "no url", t0),
        ],
        ASSEMBLED,
    )
    run_ts = dt.datetime(2026, 2, 27, 11, 0, tzinfo=dt.timezone.utc)
    out = state.insert_new(s, batch, run_ts)
    assert out.count() == s.count() + 1
    new = out.where("url = 'https://x.example/vacancy/77'").first()
    assert new.title == "early" and new.is_relevant is None and new.sent_to_telegram is False
    assert new.processed_at == run_ts.replace(tzinfo=None)
    assert out.where("id = 'id1'").first().title == "t"
    assert state.insert_new(out, batch, run_ts).count() == out.count()
    assert state.check_store(out.where("id <> 'id1' AND url LIKE '%/77'")).count() == 0


def test_check_store_rules(spark):
    s = store(spark)
    rules = {(r.id, r.rule) for r in state.check_store(s).collect()}
    assert ("id1", "id_mismatch") in rules
    assert ("id9", "sent_not_ready") not in rules
