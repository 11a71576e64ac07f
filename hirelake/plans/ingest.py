"""Ingest: captured search and posting pages to newly stored postings.

The plan is one lazy DataFrame: page facts and the pagination window, the
distinct of canonical links, an anti join against the store, a semi join of
posting pages on the new links (before any field is extracted), validation,
extraction, cleaning and first-row selection, then the insert.  Rejected pages
go to a quarantine folder with their reason; the next store state goes to a
new store folder and is read back from there.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import links, normalize, pages, state
from ..sources import files
from ..sources.tables import add_rows, read_state, write_state


@dataclass
class IngestResult:
    state: DataFrame  # the next store state, read back from its folder
    state_path: str
    inserted: int
    rejected_path: str
    counts: dict[str, int]  # parsed, saved and bad_dates (and found, new when asked)


def classified_candidates(search_pages: DataFrame, detail_pages: DataFrame, postings: DataFrame) -> DataFrame:
    """Posting pages of new URLs with their noise-free HTML and rejection reason (NULL when usable)."""
    return pages.classify_pages(links.new_detail_pages(search_pages, detail_pages, postings))


def split_candidates(classified: DataFrame, city_forms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(assembled rows of the usable pages, rejected pages with their reason)."""
    rejected = classified.where(F.col("reason").isNotNull()).select(
        "crawl_id", "url", "status", "fetched_at", "canonical_url", "reason"
    )
    usable = classified.where(F.col("reason").isNull())
    assembled = normalize.assemble_postings(pages.raw_fields(usable), city_forms)
    return assembled, rejected


def candidate_postings(search_pages: DataFrame, detail_pages: DataFrame, postings: DataFrame,
                       city_forms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(assembled rows of usable pages of new URLs, rejected pages with their reason)."""
    return split_candidates(classified_candidates(search_pages, detail_pages, postings), city_forms)


def insert(postings: DataFrame, batch: DataFrame, run_ts: dt.datetime, store_root: str,
           version: int | None = None, base: str | None = None) -> tuple[str, dict[str, int]]:
    """Write the store state with the batch's new postings; its path and how many were saved and how many have no date."""
    rows = state.new_rows(postings, batch, run_ts)
    if base:
        path = add_rows(rows, store_root, base, version)
    else:
        path = write_state(postings.select(*rows.columns).unionByName(rows), store_root, version)
    # Both sides are counted from file footers, without reading or joining rows again.
    after = read_state(postings.sparkSession, path)
    undated = lambda df: df.where(F.col("published_at").isNull()).count()
    return path, {"saved": after.count() - postings.count(), "bad_dates": undated(after) - undated(postings)}


def ingest(search_pages: DataFrame, detail_pages: DataFrame, postings: DataFrame, city_forms: DataFrame,
           run_ts: dt.datetime, store_root: str, quarantine_path: str, link_counts: bool = False,
           version: int | None = None, base: str | None = None) -> IngestResult:
    """Insert the postings of new URLs into the store and write its next state.

    The classified candidates (noise-free HTML, without the raw page) are
    persisted while the rejects and then the store are written, so the link
    joins and the page cleaning run once.  Only pages of new URLs are kept.
    Counts of parsed, saved and badly dated rows are always taken, the latter two
    from the files of both states; with ``link_counts`` the found and new link counts are
    added too.  ``version`` fixes the number of the new store state.  With
    ``base``, the path of the state that ``postings`` was read from, only the new
    rows are written.
    """
    spark = postings.sparkSession
    search_pages = links.stored_facts(search_pages)
    classified = classified_candidates(search_pages, detail_pages, postings).drop("html")
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        assembled, rejected = split_candidates(classified, city_forms)
        rejected.write.mode("overwrite").parquet(quarantine_path)
        path, tally = insert(postings, assembled, run_ts, store_root, version, base)
        parsed = classified.where(F.col("reason").isNull()).select("canonical_url").distinct().count()
    finally:
        classified.unpersist()
    out = read_state(spark, path)
    counts = {"parsed": parsed, **tally}
    if link_counts:
        counts["found"] = links.distinct_links(search_pages).select("url").distinct().count()
        counts["new"] = links.new_links(search_pages, postings).select("url").distinct().count()
    files.write_text(spark, f"{path}/_counts.json", json.dumps(counts))
    return IngestResult(out, path, counts["saved"], quarantine_path, counts)
