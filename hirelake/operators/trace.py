"""How far each posting link got on its way to the channel, and why it stopped there."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.urls import canonical_url
from . import links, pages, state


def _stored_outcomes(postings: DataFrame, receipts: DataFrame, as_of: dt.date) -> DataFrame:
    """``url, outcome`` of the stored postings of each link; of several, the first in the order of the tests."""
    refused = receipts.where(~F.col("ok")).select(F.col("posting_id").alias("id")).distinct().withColumn("refused", F.lit(True))
    unsummarised = F.greatest(*[F.col(c).isNull() for c in state.SUMMARY_COLUMNS])
    tests = {
        "sent": F.col("sent_to_telegram"), "irrelevant": ~F.col("is_relevant"), "undated": F.col("published_at").isNull(),
        "missed": F.col("published_at") < F.lit(as_of), "unjudged": F.col("is_relevant").isNull(), "unsummarised": unsummarised,
        "refused": F.col("refused"), "ready": F.lit(True),
    }
    first = F.coalesce(*[F.when(test, F.lit(place)) for place, test in enumerate(tests.values())])
    rows = state.mark_sent(postings, receipts).join(refused, "id", "left").select(canonical_url("url").alias("url"), first.alias("place"))
    names = F.array(*[F.lit(name) for name in tests])
    return rows.groupBy("url").agg(F.min("place").alias("place")).select("url", names[F.col("place")].alias("stored_outcome"))


def posting_trace(search_pages: DataFrame, detail_pages: DataFrame, postings: DataFrame, receipts: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per posting link found: the terms that found it, when it was first seen, and its outcome.

    A stored posting is sent, irrelevant, undated, missed (published before the
    day), unjudged, unsummarised, refused by the channel, or ready.  A link
    that is not stored was captured, captured only as unusable pages, or not
    captured.  Page texts are judged where they are read; only links move.
    """
    found = links.kept_links(search_pages).where("url <> ''").groupBy("url").agg(
        F.array_sort(F.collect_set("keyword")).alias("keywords"), F.min("fetched_at").alias("first_seen"))
    captures = pages.valid_pages(detail_pages).groupBy(canonical_url("url").alias("url")).agg(F.max("valid").alias("usable"))
    captured = F.when(F.col("usable"), "captured").when(~F.col("usable"), "unusable").otherwise("not_captured")
    return found.join(_stored_outcomes(postings, receipts, as_of), "url", "left").join(captures, "url", "left").select(
        "url", "keywords", "first_seen", F.coalesce("stored_outcome", captured).alias("outcome"))
