"""End-to-end star schema update workflow, with constraints enforced at every step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import or_zero
from tillhouse.jobs import job
from tillhouse.operators.dimensional import Star
from tillhouse.operators.joins import union_all
from tillhouse.operators.subtotals import precompute_subtotals
from tillhouse.plans.loading.corrections import merge_sound_changes
from tillhouse.plans.loading.extracts import load_tables, recreate_tables
from tillhouse.plans.loading.feed import append_messages
from tillhouse.plans.summaries.definitions import (
    BASE_SUMMARIES,
    REGION_MONTH,
    refresh_summaries,
    summary_measures,
)
from tillhouse.plans.workflows.steps import LoggedRun
from tillhouse.sources.readers import read_table, make_table_reader
from tillhouse.sources.tables import SALE_CHANGES, SALE_FEED, STAR_TABLES
from tillhouse.sources.warehouse import Warehouse


def _compare_summary_snapshots(**summaries: DataFrame) -> DataFrame:
    """Pivot snapshots of the region/month summary into columns, filling missing groups with 0."""
    keys = REGION_MONTH.keys
    combined_df = union_all(
        df.select(*keys, "cnt_rows", "total_amount").toDF(
            *keys, f"rows_{label}", f"amount_{label}"
        )
        for label, df in summaries.items()
    )
    agg_exprs = (
        or_zero(F.sum(name)).alias(name)
        for name in combined_df.columns
        if name not in keys
    )
    return combined_df.groupBy(*keys).agg(*agg_exprs)


@job
def star_update_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the star schema, append the sales feed, merge corrections and refresh the summaries.

    Records that would violate a constraint are quarantined and not applied. The job stops at the
    first failed step and is safe to rerun because it starts with a full reload. Returns the line
    count and amount per region and month, before and after the update.
    """
    warehouse = Warehouse(spark, output_dir, apart_from=data_dir)
    feed_df, changes_df = (
        read_table(spark, data_dir, table) for table in (SALE_FEED, SALE_CHANGES)
    )
    warehouse_reader = make_table_reader(spark, warehouse.folder)

    def rebuild_summaries() -> None:
        # The reload dropped all other fact summaries, so only these grains are needed.
        grains = [summary.keys for summary in BASE_SUMMARIES]
        star = precompute_subtotals(
            Star.read(spark, warehouse.folder), grains, summary_measures()
        )
        refresh_summaries(warehouse, star)

    with LoggedRun(warehouse, "star_update_job", keep_going=False) as run:
        run.step("create_tables", lambda: recreate_tables(warehouse, STAR_TABLES))
        run.step("load", lambda: load_tables(warehouse, data_dir, STAR_TABLES))
        run.step("build_summaries", rebuild_summaries)
        before_df = warehouse.read(REGION_MONTH.name)
        run.step(
            "append_feed", lambda: append_messages(warehouse, feed_df, warehouse_reader)
        )
        run.step("merge_changes", lambda: merge_sound_changes(warehouse, changes_df))
        run.step("refresh_summaries", rebuild_summaries)
    return _compare_summary_snapshots(
        before=before_df, after=warehouse.read(REGION_MONTH.name)
    )
