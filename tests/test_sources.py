"""Sources and sinks: declared schemas, the versioned store, quarantine, CSV round trips and the outbox."""

import datetime as dt
import os

import pytest

from hirelake.operators import state
from hirelake.sources import files
from hirelake.sources.schemas import  POSTINGS
from hirelake.sources.tables import SchemaMismatch, of_days, read_state, scan_postings, store_versions, table_path, write_state

AT = dt.datetime(2026, 2, 27, 8, 0, tzinfo=dt.timezone.utc)


def test_store_missing_reads_empty_and_bad_schema_fails(spark, tmp_dir, sf001):
    assert scan_postings(spark, f"{tmp_dir}/nothing-here").count() == 0
    assert scan_postings(spark, f"{tmp_dir}/nothing-here").schema == POSTINGS
    spark.createDataFrame([("x",)], "id string").write.parquet(f"{tmp_dir}/wrong")
    with pytest.raises(SchemaMismatch):
        scan_postings(spark, f"{tmp_dir}/wrong")
    stored = scan_postings(spark, table_path(sf001, "postings"))
    root = f"{tmp_dir}/store"
    write_state(stored, root)
    write_state(stored.limit(3), root)
    files.write_text(spark, f"{root}/v00000009/part-0.parquet", "half-written")  # an uncommitted folder
    assert [v for v, _ in store_versions(spark, root)] == [1, 2]
    assert scan_postings(spark, root).count() == 3


def test_updates_write_the_changed_days_only(spark, tmp_dir, sf001):
    root = f"{tmp_dir}/store"
    postings = scan_postings(spark, table_path(sf001, "postings"))
    first = write_state(postings, root)
    stored = read_state(spark, first)
    late = stored.where("NOT sent_to_telegram AND published_at = DATE '2026-02-27'").limit(1)
    receipt = spark.createDataFrame([(late.first().id, True)], "posting_id string, ok boolean")
    days = state.days_delivered(stored, receipt)
    assert days == [dt.date(2026, 2, 27)]
    written = lambda: set(files.glob(spark, f"{root}/days/*/*"))
    before = written()
    second = write_state(state.mark_sent(of_days(stored, days), receipt), root, base=first, days=days)
    assert [folder.split("/")[-2] for folder in written() - before] == ["published_at=2026-02-27"]
    after = read_state(spark, second)
    assert same_rows(after, state.mark_sent(postings, receipt)) and same_rows(read_state(spark, first), postings)

    # Rows written by a run that stopped before its state was complete do not count.
    write_state(after.limit(5), root, base=second, days=[dt.date(2026, 2, 26), None])
    os.rename(f"{root}/v00000003/_SUCCESS", f"{root}/v00000003/stopped")
    assert same_rows(scan_postings(spark, root), after)
    assert write_state(of_days(after, []), root, base=second, days=[]).endswith("v00000004")
    assert same_rows(scan_postings(spark, root), after)


def same_rows(a, b):
    return a.count() == b.count() and a.select(*b.columns).exceptAll(b).count() == 0


def test_streams_read_tables_kept_as_folders(spark, sf0001, tmp_dir):
    from hirelake.streaming.jobs import run_to_end, stream_table

    table = spark.read.parquet(f"{sf0001}/delivery_receipts.parquet")
    table.repartition(3).write.parquet(f"{tmp_dir}/delivery_receipts.parquet")
    for n, folder in enumerate((sf0001, tmp_dir)):
        stream = stream_table(spark, folder, "delivery_receipts", table.schema)
        run_to_end(stream.writeStream.format("parquet").option("path", f"{tmp_dir}/out{n}"), f"{tmp_dir}/state{n}")
        assert spark.read.parquet(f"{tmp_dir}/out{n}").count() == table.count()
