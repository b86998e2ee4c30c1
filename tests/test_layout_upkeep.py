"""Tests for data-skipping metrics, row diffs and incremental updates of the clustered copy."""

import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_results_equal,
    list_data_files,
    sort_rows,
    query,
    rows_of,
    count_rows_per_task,
)
from tillhouse.operators import differences
from tillhouse.operators.differences import explode_added_rows, diff_rows
from tillhouse.operators.hot_keys import salted_join
from tillhouse.operators.skipping import compute_scan_fractions
from tillhouse.plans.layout.clustered import CLUSTERED_FACTS
from tillhouse.plans.layout.copies import FACT_FOREIGN_KEYS
from tillhouse.plans.layout.upkeep import (
    catch_up_clustered,
    clustered_feed_load,
    compare_layouts,
)
from tillhouse.sources.readers import literal_rows
from tillhouse.sources.warehouse import Warehouse


def test_scan_fractions_match_brute_force_computation(at_scale):
    rng = random.Random(0)
    blocks = [
        [rng.randint(3 * n, 4 * n + 2) + 2**60 for _ in range(n + 1)] for n in range(12)
    ]
    blocks += [[None, None], [None, 2**60 + 9]]
    non_null_blocks = [
        [value for value in block if value is not None] for block in blocks
    ]
    total = sum(map(len, blocks))
    values = set().union(*non_null_blocks)
    fractions = [
        sum(
            len(block)
            for block, non_null in zip(blocks, non_null_blocks)
            if non_null and min(non_null) <= v <= max(non_null)
        )
        / total
        for v in values
    ]
    rows = [
        (block_id, value, None)
        for block_id, block in enumerate(blocks)
        for value in block
    ]
    df = literal_rows(at_scale, rows, "file int, value bigint, day date")
    day_stats, value_stats = rows_of(
        compute_scan_fractions(df, col("file"), ["value", "day"])
    )
    assert day_stats == ("day", total, 14, 0, None, None)
    assert value_stats == (
        "value",
        total,
        14,
        len(values),
        pytest.approx(mean(fractions)),
        max(fractions),
    )


def test_diff_rows_counts_duplicates_and_distinguishes_null_positions(at_scale):
    old = [
        (1, 5, None),
        (2, 1, 1),
        (2, 1, 1),
        (3, 7, 7),
        (None, 1, 2),
        (4, 1, 2),
        (4, 2, 1),
    ]
    new = [
        (1, None, 5),
        *[(2, 1, 1)] * 4,
        (3, 7, 7),
        (None, None, None),
        (4, 1, 1),
        (4, 2, 2),
    ]
    count_deltas = Counter(new)
    count_deltas.subtract(old)
    dfs = (literal_rows(at_scale, rows, "day int, a int, b int") for rows in (old, new))
    diff_df = diff_rows(*dfs, by=["day"])
    assert rows_of(diff_df) == sort_rows(
        (*row, count) for row, count in count_deltas.items() if count
    )
    assert rows_of(explode_added_rows(diff_df)) == sort_rows(count_deltas.elements())


def test_diff_rows_compares_only_changed_groups(spark, monkeypatch):
    join_results = []

    def spy_salted_join(*args):
        join_results.append(salted_join(*args))
        return join_results[0]

    monkeypatch.setattr(differences, "salted_join", spy_salted_join)
    old, new = (
        spark.range(size).withColumn("day", col("id") % 100) for size in (1_000, 1_001)
    )
    assert rows_of(diff_rows(old, new, by=["day"])) == [(1_000, 0, 1)]
    assert join_results[0].count() == 21


def test_explode_added_rows_distributes_duplicates_across_tasks(unaided):
    diff_df = literal_rows(unaided, [(1, 2_000_001)], "day int, gained bigint")
    counts = count_rows_per_task(explode_added_rows(diff_df))
    assert sum(counts) == 2_000_001 and max(counts) <= 500_000


def test_clustered_copy_is_extended_until_clustering_degrades_or_rows_are_deleted(
    spark, out_dir
):
    def make_facts(start, end):
        return spark.range(start, end).selectExpr(
            "id % 50 AS calendar_id", "hash(id) AS store_id"
        )

    warehouse = Warehouse(spark, out_dir)
    keys = ["calendar_id", "store_id"]
    CLUSTERED_FACTS.store(warehouse, lambda _: make_facts(0, 6_400), keys=keys)
    for start, end, action, min_block_no in [
        (0, 6_420, "extended", -1),
        (0, 6_440, "extended", -2),
        (0, 6_540, "rebuilt", 0),
        (1, 6_541, "rebuilt", 0),
    ]:
        assert (
            catch_up_clustered(warehouse, make_facts(start, end), tolerance=1.07)
            == action
        )
        clustered = query(out_dir, "FROM fact_sales_clustered")
        assert_results_equal(clustered.drop_columns("block_no"), make_facts(start, end))
        assert min(clustered["block_no"].to_pylist()) == min_block_no
        assert CLUSTERED_FACTS.settings(warehouse) == {"keys": keys}


def test_clustered_feed_load_appends_sales_exactly_once_after_failure(
    spark, small_dir, out_dir, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            "tillhouse.plans.layout.upkeep.catch_up_clustered", raise_interrupted
        )
        clustered_feed_load(spark, small_dir, out_dir)
    files_before = set(list_data_files(out_dir, CLUSTERED_FACTS.name))
    for action in ("extended", "kept"):
        report = clustered_feed_load(spark, small_dir, out_dir).collect()
        facts = query(out_dir, "FROM fact_sales")
        assert {(row.action, row.row_count) for row in report} == {(action, len(facts))}
        assert max(row.mean_read_share for row in report) < 0.5
        assert_results_equal(
            query(out_dir, "SELECT * EXCLUDE (block_no) FROM fact_sales_clustered"),
            facts,
        )
    assert files_before < set(list_data_files(out_dir, CLUSTERED_FACTS.name))


def test_sorted_copy_skips_data_on_sort_key_and_clustered_copy_on_all_keys(
    spark, medium_dir
):
    report = compare_layouts(spark, medium_dir).collect()
    fractions = {
        (row.table_name, row.key_column): row.mean_read_share for row in report
    }
    assert len(fractions) == 15 and len({row.row_count for row in report}) == 1
    for key in FACT_FOREIGN_KEYS:
        other_fractions = [
            fractions[f"fact_sales_by_{other}", key]
            for other in FACT_FOREIGN_KEYS
            if other != key
        ]
        assert (
            fractions[f"fact_sales_by_{key}", key]
            < 0.6
            < min(*other_fractions, fractions["fact_sales", key])
        )
        assert fractions["fact_sales_clustered", key] < 0.42
