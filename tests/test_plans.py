"""Plan checks: where Python runs, what reaches the scan, what is broadcast and what a shuffle carries."""

import re

from hirelake.operators import links, state
from hirelake.plans import queries
from hirelake.plans.ingest import candidate_postings
from hirelake.session import DEMO_RUN
from hirelake.sources.tables import read_state, read_table, write_state

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_prunes_store_partitions(spark, sf001, tmp_dir):
    stored = read_state(spark, write_state(read_table(spark, sf001, "postings"), f"{tmp_dir}/store"))
    plan = physical(state.ready_to_publish(stored, DEMO_RUN.as_of))
    assert re.search(r"PartitionFilters: \[.*published_at.*2026-02-27", plan)
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "description" not in scanned and "skills" not in scanned


def test_no_hash_shuffle_carries_html(spark, sf001):
    t = {n: read_table(spark, sf001, n) for n in ["search_pages", "detail_pages", "postings", "city_forms"]}
    assembled, _ = candidate_postings(t["search_pages"], t["detail_pages"], t["postings"], t["city_forms"])
    df = state.insert_new(t["postings"], assembled, DEMO_RUN.run_ts)
    lines = df._jdf.queryExecution().executedPlan().treeString().split("\n")
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            assert "html" not in line and "html" not in child, line


def test_known_pages_are_filtered_in_the_scan_stage(spark, sf001):
    """Without broadcasts, as with large link sets, the page scan is filtered before its shuffle."""
    t = {n: read_table(spark, sf001, n) for n in ["search_pages", "detail_pages", "postings"]}
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        plan = physical(links.new_detail_pages(t["search_pages"], t["detail_pages"], t["postings"]))
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    exchange = plan.index("Exchange hashpartitioning(canonical_url")
    assert "might_contain" in plan[exchange:plan.index("FileScan", exchange)]


def test_link_jobs_parse_search_pages_once(spark, sf001):
    """Jobs that need page facts more than once read the written facts, not the pages."""
    for job in (queries.pagination_cutoff, queries.distinct_links, queries.new_links, queries.link_counts, queries.keyword_yield):
        assert "html" not in physical(job(spark, sf001)), job.__name__


def test_store_files_follow_the_days(spark, sf001, tmp_dir):
    postings = read_table(spark, sf001, "postings")
    path = write_state(postings.repartition(16), f"{tmp_dir}/store")
    written = len(read_state(spark, path).inputFiles())
    assert written == postings.select("published_at").distinct().count()
