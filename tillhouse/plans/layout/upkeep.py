"""Compare fact table layouts and maintain the clustered copy as the facts change."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name, lit

from tillhouse.jobs import job
from tillhouse.operators.curves import BLOCK_NO, cluster
from tillhouse.operators.differences import COUNT_DELTA, explode_added_rows, diff_rows
from tillhouse.operators.joins import union_all
from tillhouse.operators.skipping import compute_scan_fractions
from tillhouse.plans.layout.clustered import CLUSTERED_FACTS
from tillhouse.plans.layout.copies import FACT_FOREIGN_KEYS, get_sorted_copy
from tillhouse.plans.loading.feed import feed_append_load
from tillhouse.session import run_concurrently, force_full_parallelism
from tillhouse.sources.derived import DerivedTable
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import FACT_SALES
from tillhouse.sources.warehouse import Warehouse

MAX_DEGRADATION_FACTOR = 1.25


def catch_up_clustered(
    warehouse: Warehouse, facts_df: DataFrame, tolerance: float = MAX_DEGRADATION_FACTOR
) -> str:
    """Sync the clustered copy with ``facts_df`` and return ``kept``, ``extended`` or ``rebuilt``.

    New rows are clustered separately and appended as blocks of the usual size, numbered from -1
    downwards. These blocks span wider ranges, so the copy is rebuilt once the mean scan fraction of
    any key exceeds ``tolerance`` times that of the original blocks. It is also rebuilt if rows were
    updated or deleted. Only table contents are compared, so an interrupted run is safe to retry.
    """
    clustered_df = warehouse.read(CLUSTERED_FACTS.name)
    layout = CLUSTERED_FACTS.settings(warehouse)
    diff_df = materialize(diff_rows(clustered_df, facts_df, by=["calendar_id"]))
    if diff_df.isEmpty():
        return "kept"
    if diff_df.where(col(COUNT_DELTA) < 0).isEmpty() and not clustered_df.isEmpty():
        new_blocks_df = _build_appended_blocks(
            clustered_df, materialize(explode_added_rows(diff_df)), layout["keys"]
        )
        if (
            _measure_clustering_degradation(
                warehouse.append(CLUSTERED_FACTS.name, new_blocks_df), layout["keys"]
            )
            <= tolerance
        ):
            return "extended"
    CLUSTERED_FACTS.store(warehouse, lambda _: facts_df, **layout)
    return "rebuilt"


def _build_appended_blocks(
    clustered_df: DataFrame, new_rows_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    row_count, min_block_no, max_block_no = clustered_df.agg(
        count("*"), F.min(BLOCK_NO), F.max(BLOCK_NO)
    ).first()
    blocks_df = cluster(
        new_rows_df,
        keys,
        math.ceil(row_count / (max_block_no - min_block_no + 1)),
        min_blocks=1,
    )
    return blocks_df.withColumn(BLOCK_NO, min(min_block_no, 0) - 1 - col(BLOCK_NO))


def _measure_clustering_degradation(
    clustered_df: DataFrame, keys: Sequence[str]
) -> float:
    """Return the largest factor by which appended blocks increased a key's mean scan fraction."""

    def collect_mean_fractions(df: DataFrame) -> dict[str, float]:
        fractions_df = compute_scan_fractions(df, col(BLOCK_NO), keys).dropna()
        return dict(fractions_df.select("key_column", "mean_read_share").collect())

    dfs = [clustered_df, clustered_df.where(col(BLOCK_NO) >= 0)]
    current, baseline = run_concurrently(
        clustered_df.sparkSession, collect_mean_fractions, dfs
    )
    return max(
        (current[key] / fraction for key, fraction in baseline.items()), default=1.0
    )


@job
def clustered_feed_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tolerance: float = MAX_DEGRADATION_FACTOR,
) -> DataFrame:
    """Load new sales from point-of-sale messages and update the clustered copy incrementally.

    The facts and the copy in ``output_dir`` are initialized from the input facts. The copy also
    picks up changes that other jobs made to the facts, and is rebuilt only when
    ``catch_up_clustered`` requires it. Returns the current scan fractions for each clustering key,
    with the ``action`` taken.
    """
    warehouse = Warehouse(spark, output_dir)
    read = warehouse.tables(at_first=data_dir)
    if not warehouse.has(CLUSTERED_FACTS.name):
        CLUSTERED_FACTS.store(warehouse, read, keys=list(FACT_FOREIGN_KEYS))
    feed_append_load(spark, data_dir, warehouse.folder)
    action = catch_up_clustered(warehouse, read(FACT_SALES), tolerance)
    clustered_df = warehouse.read(CLUSTERED_FACTS.name)
    keys = CLUSTERED_FACTS.settings(warehouse)["keys"]
    return compute_scan_fractions(clustered_df, col(BLOCK_NO), keys).withColumn(
        "action", lit(action)
    )


@job
def compare_layouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the scan fraction of lookups by day, product and store for each fact table layout.

    Compares the fact table's existing layout with the three sorted copies and the clustered copy,
    which are written first if missing from ``output_dir``. Each file counts as one block, so the
    fractions are upper bounds: row groups within a large file may also be skipped.
    """
    warehouse = Warehouse(spark, output_dir)
    read = warehouse.tables(at_first=data_dir)
    layouts = {get_sorted_copy(FACT_SALES, key): {} for key in FACT_FOREIGN_KEYS}
    layouts[CLUSTERED_FACTS] = {"keys": list(FACT_FOREIGN_KEYS)}

    def measure_layout(table_name: str, df: DataFrame) -> DataFrame:
        fractions_df = compute_scan_fractions(df, input_file_name(), FACT_FOREIGN_KEYS)
        return fractions_df.select(lit(table_name).alias("table_name"), "*")

    def measure_copy(table: DerivedTable) -> DataFrame:
        if not warehouse.has(table.name):
            table.store(warehouse, read, **layouts[table])
        return measure_layout(table.name, warehouse.read(table.name))

    with force_full_parallelism(spark):
        fraction_dfs = run_concurrently(spark, measure_copy, layouts)
    return union_all([measure_layout(FACT_SALES.name, read(FACT_SALES)), *fraction_dfs])
