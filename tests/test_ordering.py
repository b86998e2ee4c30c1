"""Compare the ordering operators with plain Python on skewed data, where one group has most rows."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import ceil
from random import Random

import pytest
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, spark_partition_id

from tests.support import sort_rows, get_query_plan, rows_of
from tillhouse.operators.ordering import (
    compute_exact_quantiles,
    with_running_totals,
    range_partition_evenly,
    top_n_per_group,
)
from tillhouse.operators.recommending import find_lowest_unused_ranks
from tillhouse.sources.readers import literal_rows

GROUP_SIZES = {"hot": 300, None: 90, "": 1, "small": 7}
WEIGHTS = {
    group: Random(size).choices(range(1, 10), k=size)
    for group, size in GROUP_SIZES.items()
}


@pytest.fixture
def rows(at_scale):
    input_rows = [
        (group, position, weight)
        for group, weights in WEIGHTS.items()
        for position, weight in enumerate(weights)
    ]
    Random(1).shuffle(input_rows)
    return literal_rows(at_scale, input_rows, "name string, at int, weight int")


def test_running_totals_accumulate_across_partitions(rows):
    expected = [
        (group, position, weights[position], running_total, sum(weights))
        for group, weights in WEIGHTS.items()
        for position, running_total in enumerate(accumulate(weights))
    ]
    totals_df = with_running_totals(rows, ["name"], ["at"], {"so_far": col("weight")})
    assert rows_of(totals_df) == sort_rows(expected)


def test_global_row_numbers_have_no_gaps(rows):
    numbered_df = with_running_totals(
        rows, [], [asc_nulls_last("name"), "at"], {"number": lit(1)}
    )
    assert [row[-2] for row in rows_of(numbered_df)] == list(
        range(1, sum(GROUP_SIZES.values()) + 1)
    )


def test_quantiles_are_exact(rows):
    probabilities = {
        "low": Fraction(1, 100),
        "middle": Fraction(1, 2),
        "top": Fraction(1),
    }
    expected = []
    for group, weights in WEIGHTS.items():
        values = [
            position for position, weight in enumerate(weights) for _ in range(weight)
        ]
        quantiles = (
            values[ceil(probability * len(values)) - 1]
            for probability in probabilities.values()
        )
        expected.append((group, len(values), *quantiles))
    assert rows_of(
        compute_exact_quantiles(rows, ["name"], "at", "weight", probabilities)
    ) == sort_rows(expected)


def test_identical_rows_are_distributed_across_partitions(at_scale):
    duplicates_df = at_scale.range(0, 8000, numPartitions=16).select(
        (col("id") * 0).alias("value")
    )
    partition_ids_df = range_partition_evenly(duplicates_df, ["value"]).select(
        spark_partition_id()
    )
    assert max(Counter(rows_of(partition_ids_df)).values()) <= 3000


def test_top_n_applies_limit_before_shuffle(rows):
    top_df = top_n_per_group(rows, ["name"], [desc("at")], 2)
    assert rows_of(top_df.where("name = 'hot'").select("place", "at")) == [
        (1, 299),
        (2, 298),
    ]
    assert "row_number(), 2, Partial" in get_query_plan(top_df)


@pytest.mark.parametrize("size", [3, 70])
def test_lowest_unused_ranks_match_brute_force_search(at_scale, size):
    used_ranks = {
        1: set(),
        2: set(range(64)),
        3: set(range(1000)) - {63, 640},
        4: set(Random(4).sample(range(300), 280)),
        5: {10**12},
    }
    members_df = literal_rows(
        at_scale, [(member,) for member in used_ranks], "member int"
    )
    pairs = [(member, rank) for member, ranks in used_ranks.items() for rank in ranks]
    expected = [
        (member, rank, position)
        for member, ranks in used_ranks.items()
        for position, rank in enumerate(
            sorted(set(range(2000)) - ranks)[:size], start=1
        )
    ]
    used_ranks_df = literal_rows(at_scale, pairs, "member int, rank bigint")
    assert (
        rows_of(find_lowest_unused_ranks(members_df, used_ranks_df, size)) == expected
    )
