"""Streaming tests for multi-file input, mid-batch failures and recovery."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from queue import Queue

import pytest
from tests.support import rows_of
from tillhouse.sources.readers import literal_rows
from tillhouse.sources.tables import SNOW_REGION
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import runner
from tillhouse.streaming.totals import (
    stream_daily_store_units,
    stream_high_volume_regions,
    stream_region_month_summary,
)


def inject_second_batch_failure(patch, target, method_name):
    """Fail the second micro-batch after one write, before the batch is committed."""
    original = getattr(target, method_name)

    def write_then_fail(table, df, batch_no):
        result = original(table, df, batch_no)
        if batch_no == 1:
            raise OSError("power cut")
        return result

    patch.setattr(target, method_name, write_then_fail)


def test_deduplicating_late_id_reads_only_its_range_partition(spark, out_dir):
    def deduplicate_ids(batch_no, *ids):
        batch_df = literal_rows(spark, zip(ids), "id bigint")
        return [
            key
            for (key,) in rows_of(
                runner.deduplicate_across_batches(batch_df, batch_no, "id", out_dir)
            )
        ]

    middle_id = 1 << runner.RANGE_BITS
    recent_id = 2 << runner.RANGE_BITS
    assert deduplicate_ids(0, 5, 5, middle_id, recent_id) == [5, middle_id, recent_id]
    # Corrupt the middle partition so that the test fails if it is not pruned.
    (middle_file,) = Path(out_dir).glob("**/range_no=1/*.parquet")
    middle_file.write_bytes(b"unreadable")
    for _ in range(2):
        assert deduplicate_ids(1, 5, 6, recent_id, recent_id + 1) == [6, recent_id + 1]
    assert deduplicate_ids(2, 5, 6, 7, recent_id + 1) == [7]


def test_running_stream_processes_appends_and_restarts_after_overwrite(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(runner, "WATCH_SECONDS", 0.2)
    warehouse = Warehouse(spark.newSession(), out_dir)
    batches = Queue()

    def make_write_args(region_id):
        return SNOW_REGION.name, literal_rows(
            spark, [(region_id, "")], SNOW_REGION.schema.toDDL()
        )

    def record_batch(batch_df, batch_no):
        batches.put((batch_no, rows_of(batch_df.select("region_id"))))

    warehouse.write(*make_write_args(1))
    source = runner.StreamSource(out_dir, SNOW_REGION, every="1 second")
    with ThreadPoolExecutor(1) as pool:
        pool.submit(runner.run_stream, warehouse, "regions", source, record_batch)
        try:
            assert batches.get(timeout=60) == (0, [(1,)])
            warehouse.append(*make_write_args(2))
            assert batches.get(timeout=60) == (1, [(2,)])
            warehouse.write(*make_write_args(3))
            assert batches.get(timeout=60) == (0, [(3,)])
        finally:
            for query in warehouse.spark.streams.active:
                query.stop()
