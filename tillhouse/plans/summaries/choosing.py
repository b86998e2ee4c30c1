"""Select the summaries to materialize for a query workload, and route queries to them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.money import total
from tillhouse.jobs import job
from tillhouse.operators import lattice
from tillhouse.operators.dimensional import Star, order_dimension_columns
from tillhouse.operators.joins import union_all
from tillhouse.operators.lattice import Grain, find_cheapest_source, get_grain_columns
from tillhouse.plans.summaries.definitions import roll_up_summary, summary_measures
from tillhouse.plans.summaries.stored import FACTS_SOURCE, DEFAULT_REQUESTS
from tillhouse.sources.derived import DerivedTable, DerivedTableKind
from tillhouse.sources.readers import TableReader, literal_rows, make_table_reader
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import STAR_TABLES
from tillhouse.sources.warehouse import Warehouse

REPORT_COLUMNS = (
    "year_no",
    "quarter_no",
    "month_no",
    "category_name",
    "region_name",
    "store_name",
)


def _aggregate_facts(read: TableReader, keys: Sequence[str]) -> DataFrame:
    return Star.of(read, complete=True).totals(keys, summary_measures())


def _aggregate_to_grains(base_totals: DataFrame, grains: Iterable[Grain]) -> DataFrame:
    """Roll up ``base_totals`` to each grain and union the results, with a 1-based ``pick_no``."""
    summaries = [
        roll_up_summary(base_totals, get_grain_columns(grain)).withColumn(
            "pick_no", lit(pick_no)
        )
        for pick_no, grain in enumerate(grains, 1)
    ]
    return union_all(summaries or [base_totals.withColumn("pick_no", lit(0)).limit(0)])


def _recompute_selected_summaries(
    read: TableReader, sizes: Mapping[Grain, int]
) -> DataFrame:
    return _aggregate_to_grains(
        materialize(_aggregate_facts(read, get_grain_columns(*sizes))), sizes
    )


# Each summary is a partition of one table, so a new selection replaces the old one atomically.
SELECTED_SUMMARIES = DerivedTable(
    "summary_chosen",
    DerivedTableKind.SUMMARY,
    STAR_TABLES,
    _recompute_selected_summaries,
    partition_by="pick_no",
)


@job
def choose_summaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    columns: Sequence[str] = REPORT_COLUMNS,
    requests: Sequence[str] = (),
    row_budget: int | None = None,
    count: int = 5,
) -> DataFrame:
    """Materialize up to ``count`` summaries within ``row_budget`` that most reduce rows scanned.

    Each request is a comma-separated subset of ``columns``. By default every combination is
    requested once, and the budget is 10% of the fact rows. Only facts with a matching day, product
    and store are included, and they are scanned once. Returns each grain's estimated size, its
    source and cost under the selection and, for selected grains, the stored row count and amount.
    """
    columns = get_grain_columns(*columns)
    order_dimension_columns(columns)
    if unknown := set(get_grain_columns(*requests)) - set(columns):
        raise ValueError(
            f"The requests name {sorted(unknown)}, which are not among {columns}"
        )
    grains = lattice.enumerate_grains(columns)
    base_totals = materialize(
        _aggregate_facts(make_table_reader(spark, data_dir), columns)
    )
    fact_rows = base_totals.agg(F.sum("cnt_rows")).first()[0] or 0
    sizes = lattice.estimate_sizes(base_totals, grains)
    budget = fact_rows // 10 if row_budget is None else row_budget
    selected = lattice.choose_grains(
        sizes, requests or grains, fact_rows, budget, count
    )
    stored = SELECTED_SUMMARIES.write(
        Warehouse(spark, output_dir),
        _aggregate_to_grains(base_totals, selected),
        sizes=selected,
    )

    def describe_grain(grain: Grain) -> tuple:
        source = find_cheapest_source(grain, selected) or FACTS_SOURCE
        pick_no = list(selected).index(grain) + 1 if grain in selected else None
        return (
            grain,
            fact_rows,
            sizes[grain],
            source,
            selected.get(source, fact_rows),
            pick_no,
        )

    schema = "grain string, fact_rows long, est_rows long, source string, cost long, pick_no int"
    grain_costs = literal_rows(spark, map(describe_grain, grains), schema)
    stored_stats = stored.groupBy("pick_no").agg(
        F.count("*").alias("stored_rows"), total("total_amount").alias("total_amount")
    )
    return grain_costs.join(stored_stats, "pick_no", "left").select(
        *grain_costs.columns, *stored_stats.columns[1:]
    )


@job
def answer_chosen_grain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    requests: Sequence[str] = DEFAULT_REQUESTS,
) -> DataFrame:
    """Route each request to the smallest selected summary that covers it, or else to the facts.

    Uses the selection that ``choose_summaries`` wrote to ``output_dir``. If there is none,
    summaries are first selected for these requests. Columns outside a request's ``grain`` are null.
    """
    warehouse = Warehouse(spark, output_dir)
    requested_columns = order_dimension_columns(get_grain_columns(*requests))
    if not warehouse.has(SELECTED_SUMMARIES.name):
        choose_summaries(
            spark,
            data_dir,
            warehouse.folder,
            columns=requested_columns,
            requests=requests,
        )
    stored = warehouse.read(SELECTED_SUMMARIES.name)
    selected = SELECTED_SUMMARIES.settings(warehouse)["sizes"]

    def query_grain(request: Grain) -> DataFrame:
        if source := find_cheapest_source(request, selected):
            summary = stored.where(col("pick_no") == list(selected).index(source) + 1)
            totals = roll_up_summary(summary, get_grain_columns(request))
        else:
            totals = _aggregate_facts(
                make_table_reader(spark, data_dir), get_grain_columns(request)
            )
        return totals.withColumns(
            {"grain": lit(request), "source": lit(source or FACTS_SOURCE)}
        )

    results = union_all(map(query_grain, dict.fromkeys(requests)))
    return results.select("grain", *requested_columns, "source", *summary_measures())
