"""Incremental ingestion of sales from point-of-sale (POS) messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tillhouse.jobs import job
from tillhouse.operators.joins import flag_existing_keys, prune_lookup_keys, look_up
from tillhouse.operators.messages import parse_messages, validate_messages
from tillhouse.plans.loading.extracts import get_quarantine_name
from tillhouse.sources.derived import DerivedTable, DerivedTableKind
from tillhouse.sources.readers import TableReader, read_table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import FACT_SALES, SALE_FEED
from tillhouse.sources.warehouse import Warehouse

INGESTED_MESSAGES = DerivedTable(
    "sale_feed_booked", DerivedTableKind.RECORD, [FACT_SALES]
)


def append_messages(
    warehouse: Warehouse, messages: DataFrame, reader: TableReader
) -> DataFrame:
    """Append the valid, new sales in ``messages`` to the warehouse's fact table.

    Returns each distinct message with its rejection ``reason``, which is null if it was appended.
    A message is a ``duplicate`` if its sale is already in the table or in a valid message with a
    lower id. A message ingested by an earlier run is also a ``duplicate``, but is not quarantined.
    """
    validated = materialize(validate_messages(messages.distinct(), reader))
    valid_messages = validated.where(isnull("reason"))
    first_per_sale = valid_messages.groupBy("sale_id").agg(
        F.min("feed_id").alias("feed_id")
    )
    facts = warehouse.read(FACT_SALES.name)
    existing_sale_ids = prune_lookup_keys(
        facts.select("sale_id"), valid_messages.select("sale_id")
    )
    new_feed_ids = look_up(first_per_sale, existing_sale_ids, "left_anti").select(
        "feed_id"
    )
    reason = coalesce("reason", when(~col("is_new"), "duplicate"))
    outcomes = materialize(
        flag_existing_keys(validated, new_feed_ids, "is_new").withColumn(
            "reason", reason
        )
    )

    accepted = outcomes.where(isnull("reason"))
    rejected = outcomes.where(isnotnull("reason"))
    # Record the ids before appending, so a failure cannot leave an ingested message untracked.
    ingested_ids = _append_if_absent(
        warehouse, INGESTED_MESSAGES.name, accepted.select("feed_id")
    )
    rejected = look_up(rejected, ingested_ids, "left_anti").select(
        *SALE_FEED.columns, "reason"
    )
    _append_if_absent(warehouse, get_quarantine_name(SALE_FEED), rejected)
    warehouse.append(FACT_SALES.name, accepted.select(*FACT_SALES.columns))
    return outcomes


def _append_if_absent(
    warehouse: Warehouse, table_name: str, messages: DataFrame
) -> DataFrame:
    """Append the messages whose ``feed_id`` is not yet in the table, and return the full table."""
    if not warehouse.has(table_name):
        return warehouse.write(table_name, messages)
    existing_ids = warehouse.read(table_name).select("feed_id")
    return warehouse.append(table_name, look_up(messages, existing_ids, "left_anti"))


@job
def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse POS messages into typed sales. An omitted discount is 0; an empty one stays null."""
    messages = read_table(spark, data_dir, SALE_FEED).select("feed_id", "payload")
    return parse_messages(messages.distinct()).drop("payload")


@job
def feed_append_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new sales from POS messages to the fact table and quarantine rejected messages.

    The fact table in ``output_dir`` is initialized from the input, and dimensions stored there
    take precedence over the input's. Returns each message's outcome: ``appended``, ``malformed``,
    ``bad_value``, ``orphan`` or ``duplicate``.
    """
    warehouse = Warehouse(spark, output_dir)
    reader = warehouse.tables(at_first=data_dir)
    warehouse.read_or_start(FACT_SALES.name, reader(FACT_SALES))
    return append_messages(
        warehouse, read_table(spark, data_dir, SALE_FEED), reader
    ).select(
        "feed_id",
        coalesce("reason", lit("appended")).alias("outcome"),
        "sale_id",
        when(isnull("reason"), col("line_amount")).alias("line_amount"),
    )
