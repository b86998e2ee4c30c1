"""Selection of the aggregates of a table to materialize.

A *grain* is a set of grouping columns; a materialized grain can serve queries on any subset of them.
Sizes are estimated on Spark, and selection is greedy (Harinarayan, Rajaraman and Ullman,
"Implementing data cubes efficiently", 1996).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tillhouse.operators.profiling import estimate_distinct_counts

# Comma-separated column names.
Grain = str

# The number of grains doubles with each column.
MAX_COLUMNS = 10


def get_grain_columns(*grains: Grain) -> list[str]:
    return list(
        dict.fromkeys(column for grain in grains for column in grain.split(","))
    )


def enumerate_grains(columns: Sequence[str]) -> list[Grain]:
    """Return all non-empty subsets of ``columns``, preserving column order within each."""
    if not 1 <= len(columns) <= MAX_COLUMNS:
        raise ValueError(
            f"Grains are made of 1 to {MAX_COLUMNS} columns, not {len(columns)}"
        )
    sizes = range(1, len(columns) + 1)
    return [
        ",".join(subset) for size in sizes for subset in combinations(columns, size)
    ]


def estimate_sizes(rows: DataFrame, grains: Sequence[Grain]) -> dict[Grain, int]:
    """Estimate each grain's cardinality (at least 1) in one pass, counting null as a value."""
    # Hash each column first, since a multi-column hash skips nulls and loses their position.
    grain_hashes = (
        xxhash64(*map(xxhash64, get_grain_columns(grain))).alias(grain)
        for grain in grains
    )
    estimates = estimate_distinct_counts(rows.select(*grain_hashes)).select(
        "column_name", "approx_distinct"
    )
    cardinalities = dict(estimates.collect())
    return {grain: max(cardinalities.get(grain, 0), 1) for grain in grains}


def find_cheapest_source(
    request: Grain, materialized_sizes: Mapping[Grain, int]
) -> Grain | None:
    """Return the smallest materialized grain that covers a request, breaking ties by name."""
    required_cols = set(get_grain_columns(request))
    candidates = (
        grain
        for grain in materialized_sizes
        if required_cols.issubset(get_grain_columns(grain))
    )
    return min(
        candidates, key=lambda grain: (materialized_sizes[grain], grain), default=None
    )


def choose_grains(
    sizes: Mapping[Grain, int],
    requests: Iterable[Grain],
    fact_rows: int,
    row_budget: float,
    max_grains: int,
) -> dict[Grain, int]:
    """Select up to ``max_grains`` grains within a row budget; return their sizes in selection order.

    A request's cost is the row count of its cheapest source, or else ``fact_rows``, and is counted
    once per occurrence. Each step selects the grain that reduces the total cost most, breaking ties
    by name. If the budget is not binding, this achieves at least 63% of the optimal benefit.
    """
    request_cols = [set(get_grain_columns(request)) for request in requests]
    grain_cols = {grain: set(get_grain_columns(grain)) for grain in sorted(sizes)}
    costs, selected = [fact_rows] * len(request_cols), {}

    def compute_costs_with(grain: Grain) -> list[int]:
        grain_costs = (
            sizes[grain] if cols <= grain_cols[grain] else fact_rows
            for cols in request_cols
        )
        return list(map(min, costs, grain_costs))

    while len(selected) < max_grains:
        remaining_budget = row_budget - sum(selected.values())
        total_costs = {
            grain: sum(compute_costs_with(grain))
            for grain in grain_cols
            if sizes[grain] <= remaining_budget
        }
        best = min(total_costs, key=total_costs.get, default=None)
        if best is None or total_costs[best] == sum(costs):
            break
        costs, selected[best] = compute_costs_with(best), sizes[best]
    return selected
