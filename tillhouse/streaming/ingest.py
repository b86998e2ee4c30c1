"""Streaming jobs that ingest new sales and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from tillhouse.jobs import job
from tillhouse.operators.changes import SALE_VALUE_COLUMNS, latest_changes
from tillhouse.operators.messages import validate_messages
from tillhouse.session import default_setting
from tillhouse.sources.batches import AppendTable, UpsertTable
from tillhouse.sources.derived import DerivedTable, DerivedTableKind
from tillhouse.sources.readers import make_table_reader
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import FACT_SALES, SALE_CHANGES, SALE_FEED, STAR_TABLES
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import (
    FILES_PER_BATCH,
    StreamSource,
    deduplicate_across_batches,
    run_stream,
)

FEED_STATE = DerivedTable(
    "stream_feed_ingest", DerivedTableKind.RECORD, [SALE_FEED, *STAR_TABLES]
)
CHANGES_STATE = DerivedTable(
    "stream_apply_changes", DerivedTableKind.RECORD, [SALE_CHANGES]
)
STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _sale_columns_ddl(*names: str) -> str:
    return ", ".join(
        f"{name} {FACT_SALES.field(name).type.simpleString()}" for name in names
    )


def get_accepted_messages_table(warehouse: Warehouse) -> AppendTable:
    """Return the table of valid messages written by ``stream_feed_ingest``."""
    schema = (
        f"feed_id bigint, {_sale_columns_ddl('sale_id', *SALE_VALUE_COLUMNS)}, "
        f"category_name string, region_name string, {_sale_columns_ddl('line_amount')}"
    )
    return AppendTable(
        warehouse.spark, f"{warehouse.state(FEED_STATE.name)}/accepted", schema
    )


def get_quarantined_messages_table(warehouse: Warehouse) -> AppendTable:
    """Return the table of invalid messages quarantined by ``stream_feed_ingest``."""
    schema = SALE_FEED.schema.add("reason", "string")
    return AppendTable(
        warehouse.spark, f"{warehouse.state(FEED_STATE.name)}/refused", schema
    )


def get_current_sales_table(warehouse: Warehouse) -> UpsertTable:
    """Return the table of current sales maintained by ``stream_apply_changes``."""
    schema = f"sale_id bigint, change_id bigint, deleted boolean, {_sale_columns_ddl(*SALE_VALUE_COLUMNS)}"
    path = f"{warehouse.state(CHANGES_STATE.name)}/current"
    return UpsertTable(warehouse.spark, path, schema, ["sale_id"])


@job
def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Parse point-of-sale messages, validate them against the dimensions and ingest exactly once.

    Returns the accepted messages. Invalid ones are quarantined with their payload and rejection
    reason. Dimensions are reloaded for each micro-batch.
    """
    warehouse = Warehouse(spark, output_dir)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = deduplicate_across_batches(
            batch_df, batch_id, "feed_id", warehouse.state(FEED_STATE.name)
        )
        validated_df = materialize(
            validate_messages(deduped_df, make_table_reader(spark, data_dir))
        )
        get_accepted_messages_table(warehouse).append(
            validated_df.where(isnull("reason")), batch_id
        )
        get_quarantined_messages_table(warehouse).append(
            validated_df.where(isnotnull("reason")), batch_id
        )

    source = StreamSource(data_dir, SALE_FEED, files_per_batch, every)
    run_stream(warehouse, FEED_STATE.name, source, ingest_batch)
    return get_accepted_messages_table(warehouse).read()


@job
def stream_apply_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest version of each corrected sale from out-of-order change events.

    Deleted sales are kept as tombstones so that an older change cannot restore them. The latest
    change per sale is held in the RocksDB state store, and each batch upserts only affected sales.
    """
    warehouse = Warehouse(spark, output_dir)
    source = StreamSource(data_dir, SALE_CHANGES, files_per_batch, every)

    def upsert_batch(latest_df: DataFrame, batch_id: int) -> None:
        get_current_sales_table(warehouse).upsert(latest_df, batch_id)

    with default_setting(
        spark, STATE_STORE_PROVIDER_CONF, ROCKSDB_STATE_STORE_PROVIDER
    ):
        run_stream(warehouse, CHANGES_STATE.name, source, upsert_batch, latest_changes)
    return get_current_sales_table(warehouse).read()
