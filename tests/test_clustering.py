"""Tests for multi-key clustering of the fact table and data skipping in filtered reads."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lit, when

from tests.support import (
    assert_matches_sql,
    assert_results_equal,
    list_data_files,
    count_scanned_rows,
    query,
    rows_of,
)
from tillhouse.cli import build_parser
from tillhouse.operators.curves import cluster, with_hilbert_index
from tillhouse.operators.dimensional import Star
from tillhouse.operators.selection import select_facts
from tillhouse.plans.layout.clustered import (
    INDEXED_FACTS,
    layout_multi_key,
    star_row_selection,
)
from tillhouse.plans.layout.copies import FACT_FOREIGN_KEYS
from tillhouse.sources.readers import literal_rows
from tillhouse.sources.warehouse import Warehouse

SCAN_FRACTION_SQL = """
    WITH blocks AS (
        SELECT min({key}) AS low, max({key}) AS high, count(*) / sum(count(*)) OVER () AS share
        FROM fact_sales_clustered GROUP BY block_no
    )
    SELECT sum(share) / count(DISTINCT {key})
    FROM (SELECT DISTINCT {key} FROM fact_sales_clustered) JOIN blocks ON {key} BETWEEN low AND high
"""


@pytest.fixture(scope="module")
def stored_dir(spark, medium_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("clustered"))
    layout_multi_key(spark, medium_dir, folder)
    star_row_selection(spark, medium_dir, folder)
    return folder


@pytest.fixture(scope="module")
def indexed(spark, medium_dir, stored_dir):
    return Star.around(
        Warehouse(spark, stored_dir).read(INDEXED_FACTS.name), medium_dir
    )


def query_scalar(folder: str, sql: str):
    return rows_of(query(folder, sql))[0][0]


@pytest.mark.parametrize("dimensions, bits", [(1, 3), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_adjacent_steps(spark, dimensions, bits):
    coord_cols = list("abcde"[:dimensions])
    points = product(range(2**bits), repeat=dimensions)
    grid_df = literal_rows(
        spark, points, ", ".join(f"{column} int" for column in coord_cols)
    )
    curve = np.array(
        rows_of(
            with_hilbert_index(grid_df, coord_cols, bits).select(
                "_position", *coord_cols
            )
        )
    )
    assert curve[:, 0].tolist() == list(range(2 ** (dimensions * bits)))
    assert (abs(np.diff(curve[:, 1:], axis=0)).sum(axis=1) == 1).all()


def test_clustered_table_matches_source_with_one_file_per_block(medium_dir, stored_dir):
    clustered = query(
        stored_dir, "SELECT * EXCLUDE (block_no) FROM fact_sales_clustered"
    )
    assert_results_equal(clustered, query(medium_dir, "FROM fact_sales"))
    num_blocks = query_scalar(
        stored_dir, "SELECT count(DISTINCT block_no) FROM fact_sales_clustered"
    )
    assert num_blocks == len(list_data_files(stored_dir, "fact_sales_clustered")) == 64


@pytest.mark.parametrize("key", FACT_FOREIGN_KEYS)
def test_point_and_range_filters_on_any_key_skip_most_rows(
    spark, medium_dir, stored_dir, key
):
    assert query_scalar(stored_dir, SCAN_FRACTION_SQL.format(key=key)) < 0.42
    total_rows = query_scalar(medium_dir, "SELECT count(*) FROM fact_sales")
    low, high = query_scalar(
        medium_dir, f"SELECT quantile_disc({key}, [0.33, 0.38]) FROM fact_sales"
    )
    for predicate in (f"{key} = {low}", f"{key} BETWEEN {low} AND {high}"):
        result_df = layout_multi_key(
            spark, "/nowhere", stored_dir, where=predicate, look_up_only=True
        )
        assert count_scanned_rows(result_df) < total_rows / 2
        assert_results_equal(
            result_df.drop("block_no"),
            query(medium_dir, f"FROM fact_sales WHERE {predicate}"),
        )


def test_blocks_stay_balanced_with_skewed_keys(spark):
    skewed_id = when(col("id") % 3 > 0, col("id")).otherwise(7)
    day = date_add(lit(date(2019, 1, 1)), (skewed_id % 400).cast("int"))
    keys = {"number": -skewed_id, "day": day, "nothing": lit(None).cast("int")}
    clustered_df = cluster(
        spark.range(30_000, numPartitions=30).withColumns(keys), list(keys)
    )
    block_stats = (
        clustered_df.groupBy("block_no")
        .agg(count("*"), F.max("day") - F.min("day"))
        .collect()
    )
    assert max(size for _, size, _ in block_stats) < 2 * 30_000 / 64
    assert np.mean([span for *_, span in block_stats]) < timedelta(days=100)


@pytest.mark.parametrize("keys", [[], ["name"], ["missing"], ["id"] * 6])
def test_rejects_invalid_clustering_keys(spark, keys):
    with pytest.raises(ValueError):
        cluster(literal_rows(spark, [(1, "a")], "id int, name string"), keys)


@pytest.mark.parametrize("key", FACT_FOREIGN_KEYS)
def test_bloom_filters_skip_blocks_without_the_rare_key(medium_dir, indexed, key):
    rarest_key_sql = (
        f"SELECT {key} FROM fact_sales GROUP BY ALL ORDER BY count(*), {key} LIMIT 1"
    )
    predicate = f"{key} = {query_scalar(medium_dir, rarest_key_sql)}"
    result_df = select_facts(indexed, {"fact_sales": predicate})
    assert (
        count_scanned_rows(result_df)
        < 2 * result_df.count() * indexed.facts.count() / 64
    )
    assert_results_equal(
        result_df, query(medium_dir, f"FROM fact_sales WHERE {predicate}")
    )


def test_combined_dimension_filters_skip_blocks(medium_dir, indexed):
    product_name_sql = "SELECT max(product_name) FROM dim_product SEMI JOIN fact_sales USING (product_id)"
    product_filter = {
        "dim_product": col("product_name") == query_scalar(medium_dir, product_name_sql)
    }
    day_filter = {"dim_calendar": "full_date = '2019-03-07'"}
    month_filter = {"dim_calendar": "year_no = 2019 AND month_no = 3"}
    store_filter = {"fact_sales": "store_id IN (1, 2, 3)"}
    for selection in (
        {"any": [product_filter, day_filter]},
        {"all": [month_filter, store_filter]},
    ):
        result_df = select_facts(indexed, selection)
        assert (
            0
            < result_df.count()
            < count_scanned_rows(result_df)
            < indexed.facts.count() / 2
        )


@pytest.mark.parametrize("max_listed", [0, 5_000])
def test_nested_selections_match_outer_join_sql(
    at_scale, small_dir, monkeypatch, max_listed
):
    monkeypatch.setattr("tillhouse.operators.selection.MAX_LISTED_KEYS", max_listed)
    or_filters = [
        {"dim_store": "store_type IS NULL"},
        {"fact_sales": "quantity_sold > 3"},
        {"any": []},
    ]
    selection = {
        "any": [
            {
                "all": [
                    {"dim_calendar": "month_no < 7"},
                    {"any": or_filters},
                    {"all": []},
                ]
            }
        ]
    }
    expected_sql = """
        SELECT f.* FROM fact_sales f JOIN dim_calendar USING (calendar_id)
        LEFT JOIN dim_store s ON s.store_id = f.store_id
        WHERE month_no < 7 AND (s.store_id IS NOT NULL AND store_type IS NULL OR quantity_sold > 3)
    """
    assert_results_equal(
        select_facts(Star.read(at_scale, small_dir), selection),
        query(small_dir, expected_sql),
    )


def test_lookup_only_selection_does_not_rewrite_table(spark, medium_dir, stored_dir):
    files_before = list_data_files(stored_dir, INDEXED_FACTS.name)
    result_df = star_row_selection(spark, medium_dir, stored_dir, look_up_only=True)
    assert_matches_sql(result_df, star_row_selection, medium_dir)
    assert list_data_files(stored_dir, INDEXED_FACTS.name) == files_before


@pytest.mark.parametrize(
    "selection", [{}, {"dim_staff": "true"}, {"all": [], "any": []}]
)
def test_rejects_malformed_selection(indexed, selection):
    with pytest.raises(ValueError, match="exactly one"):
        select_facts(indexed, selection)


def test_cli_parses_selections_as_json():
    argv = [
        "star_row_selection",
        "/data",
        "--selections",
        '{"web": {"dim_store": "true"}}',
    ]
    assert build_parser().parse_args(argv).selections == {"web": {"dim_store": "true"}}
