"""Shared query execution and deduplication for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, lit, pmod, shiftright

from tillhouse.operators.bitmaps import build_bitmaps, flag_members
from tillhouse.sources import files
from tillhouse.sources.readers import locate_table, read_snapshot_stream
from tillhouse.sources.schema import Table
from tillhouse.sources.scratch import materialize, short_lived_scratch
from tillhouse.sources.warehouse import Warehouse

FILES_PER_BATCH = 10_000
WATCH_SECONDS = 10

SEEN_IDS = "seen_ids"
# Seen IDs are bucketed into ranges of 2**RANGE_BITS, spread over at most RANGES partitions.
RANGE_BITS = 24
RANGES = 4_096


@dataclass(frozen=True)
class StreamSource:
    """The source table and trigger settings of a stream.

    ``every`` is a trigger interval, such as ``"5 minutes"``, for polling new files indefinitely.
    If it is unset, the stream stops after processing all available files.
    """

    folder: str
    table: Table
    files_per_batch: int = FILES_PER_BATCH
    every: str | None = None


def run_stream(
    warehouse: Warehouse,
    name: str,
    source: StreamSource,
    store_batch: Callable[[DataFrame, int], None],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Apply ``prepare`` to the source stream and pass each micro-batch and its ID to ``store_batch``.

    Progress is checkpointed in the warehouse state ``name``, which is reset whenever the source
    table is rewritten. After a restart, the last batch may be replayed with the same batch ID
    and rows.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            store_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": source.every} if source.every else {"availableNow": True}
    )
    terminated = False
    # A query only reads the snapshot it started with, so restart it when the snapshot changes.
    while not terminated:
        snapshot = locate_table(spark, source.folder, source.table)
        state_dir = warehouse.state_from(
            name, basis=[files.qualify_path(spark, snapshot.paths[0])]
        )
        stream_df = prepare(
            read_snapshot_stream(spark, snapshot, source.files_per_batch)
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        query = writer.option("checkpointLocation", f"{state_dir}/progress").start()
        try:
            while not (terminated := query.awaitTermination(WATCH_SECONDS)):
                is_idle = source.every and not query.status["isTriggerActive"]
                if (
                    is_idle
                    and locate_table(spark, source.folder, source.table) != snapshot
                ):
                    break
        finally:
            query.stop()


def deduplicate_across_batches(
    batch_df: DataFrame, batch_id: int, key: str, state_dir: str
) -> DataFrame:
    """Return distinct rows whose key is not in an earlier batch, recording keys in ``state_dir``.

    Rows with the same key must be exact duplicates. Keys are stored as bitmap words partitioned by
    range, so a batch reads and rewrites only the affected partitions, however late its rows are.
    The latest batch's bitmaps are stored separately from earlier ones to make replays idempotent.
    """
    state_store = Warehouse(batch_df.sparkSession, state_dir)
    range_no = pmod(shiftright(key, RANGE_BITS), lit(RANGES))
    bitmaps_df = build_bitmaps(
        batch_df.withColumn("range_no", range_no), ["range_no"], key
    )
    bitmaps_df = bitmaps_df.withColumn("batch_no", lit(batch_id))
    if batch_id == 0:
        state_store.write(SEEN_IDS, bitmaps_df, partition_by="range_no")
        return batch_df.distinct()

    bitmaps_df = materialize(bitmaps_df)
    affected_ranges = [
        row.range_no for row in bitmaps_df.select("range_no").distinct().collect()
    ]
    prior_filter = col("range_no").isin(affected_ranges) & (col("batch_no") < batch_id)
    prior_by_word = (
        state_store.read(SEEN_IDS).where(prior_filter).groupBy("range_no", "word_no")
    )
    seen_df = materialize(
        prior_by_word.agg(bit_or("bits").alias("bits"), lit(0).alias("batch_no"))
    )
    state_store.replace_partitions(
        SEEN_IDS, affected_ranges, bitmaps_df.unionByName(seen_df)
    )
    flagged_df = flag_members(
        batch_df.distinct(), key, seen_df.select("word_no", "bits"), "is_seen"
    )
    return flagged_df.where(~col("is_seen")).drop("is_seen")
