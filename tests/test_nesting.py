import re
from copy import deepcopy
from functools import partial

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_results_equal,
    get_query_plan,
    query,
    rows_of,
    count_rows_per_task,
    write_tables,
)
from tillhouse.functions.dates import PERIOD_END, PERIOD_START
from tillhouse.operators import nesting
from tillhouse.operators.archive import build_price_lists, refresh_product_copies
from tillhouse.operators.nesting import flatten_nested
from tillhouse.operators.pieces import restore_regions
from tillhouse.plans.nested import reports as nested
from tillhouse.plans.nested import upkeep
from tillhouse.plans.nested.flattening import (
    nested_to_snowflake,
    sales_at_historic_prices,
)
from tillhouse.plans.nested.upkeep import (
    nest_sales,
    nested_merge_sales,
    nested_period_slice,
    nested_reprice,
    nested_table_io,
)
from tillhouse.plans.quality.checks import check_primary_key
from tillhouse.plans.quality.consistency import reconcile_archive
from tillhouse.plans.quality.profiles import profile_nested, row_counts
from tillhouse.plans.snowflake import reports as flat
from tillhouse.plans.workflows.nested_archive import nested_archive_job
from tillhouse.sources.readers import read_regions, read_table
from tillhouse.sources.tables import REGION_OBJECTS, SNOW_PRODUCT
from tillhouse.sources.warehouse import Warehouse


def collect_region_objects(regions_df):
    rows = regions_df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: (row["region_id"], row.get("part_no")))


def flatten_stores(regions):
    return [store for region in regions for store in region["stores"] or [] if store]


@pytest.fixture(scope="module")
def archive(spark, odd_dir):
    return collect_region_objects(read_table(spark, odd_dir, REGION_OBJECTS))


@pytest.fixture(scope="module")
def parts_dir(at_scale, odd_dir, tmp_path_factory):
    """Return a directory with the edge-case snowflake data nested into rows of at most seven lines."""
    output_dir = str(tmp_path_factory.mktemp("parts"))
    nest_sales(at_scale, odd_dir, output_dir, lines_per_row=7)
    return output_dir


def test_large_regions_and_stores_are_split_into_bounded_rows(
    spark, odd_dir, parts_dir
):
    regions_df = read_table(spark, parts_dir, REGION_OBJECTS)
    assert_matches_sql(flatten_nested(regions_df), nest_sales, odd_dir)
    assert regions_df.schema["stores"] == REGION_OBJECTS.schema["stores"]

    stored_rows = collect_region_objects(regions_df)
    assert max(row["part_no"] for row in stored_rows) > 10
    assert all(
        sum(max(1, len(store["lines"])) for store in row["stores"]) <= 7
        for row in stored_rows
    )


def make_nested_region(session, store_sizes):
    """Build the inputs for one region with the given store sizes. Sale IDs start at 0 in each store."""
    regions_df = session.range(1).selectExpr("id AS region_id", "'Coast' AS r_name")
    store_ids_df = session.range(len(store_sizes)).toDF("store_id")
    stores_df = store_ids_df.selectExpr(
        "0L AS region_id", "store_id", "'Corner' AS s_name"
    )
    cross_joined_df = store_ids_df.join(
        session.range(max(store_sizes)).toDF("sale_id").hint("broadcast")
    )
    sales_df = cross_joined_df.where(
        f"sale_id < array{tuple(store_sizes)}[int(store_id)]"
    )
    return (
        regions_df,
        stores_df,
        sales_df.selectExpr("store_id", "struct(sale_id) AS line"),
    )


@pytest.mark.parametrize("lines_per_row", [1, 6, 2**40])
def test_stores_of_any_size_are_split_into_full_sorted_chunks(
    at_scale, monkeypatch, lines_per_row
):
    monkeypatch.setattr(nesting, "LINES_PER_SORT", 10, raising=False)
    store_sizes = [0, 1, 3, 4, 9, 10, 11, 18, 40]
    chunk_size = (lines_per_row + 1) // 2
    nested_df = nesting.nest(*make_nested_region(at_scale, store_sizes), lines_per_row)
    exploded_df = nested_df.selectExpr("inline(arrays_zip(stores, positions))")
    chunks_df = exploded_df.select(
        "stores.store_id", "positions.first_line_pos", "stores.lines.sale_id"
    )
    assert rows_of(chunks_df) == [
        (store_id, start + 1, list(range(size)[start : start + chunk_size]))
        for store_id, size in enumerate(store_sizes)
        for start in range(0, max(size, 1), chunk_size)
    ]


def test_lines_of_normal_sized_stores_are_shuffled_only_twice(at_scale):
    plan = get_query_plan(
        nesting.nest(*make_nested_region(at_scale, [0, 30, 300]), lines_per_row=100)
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert (
        len([columns for columns in shuffle_inputs if re.search(r"\blines?#", columns)])
        == 2
    )


def test_nesting_task_count_scales_with_line_count(at_scale, monkeypatch):
    monkeypatch.setattr(nesting, "LINES_PER_TASK", 100, raising=False)
    nested_df = nesting.nest(*make_nested_region(at_scale, [300] * 4), lines_per_row=4)
    assert len(count_rows_per_task(nested_df)) == 12


def test_reports_on_split_regions_match_flat_reports(spark, odd_dir, parts_dir):
    for nested_report, flat_report in [
        (nested.nested_region_value, flat.region_value),
        (nested.nested_region_line_counts, flat.region_line_counts),
        (nested.nested_region_subset_stats, flat.region_subset_stats),
        (nested.nested_high_volume_regions, flat.high_volume_regions),
    ]:
        expected_df = flat_report(spark, odd_dir)
        assert_results_equal(
            nested_report(spark, parts_dir).select(*expected_df.columns), expected_df
        )
    volumes = nested.nested_high_volume_regions(spark, parts_dir).collect()
    assert volumes and all(row.total_qty == row.folded_qty for row in volumes)


def reassemble_regions(parts):
    """Combine the rows of a split table into one row per region, in plain Python."""
    regions = {}
    for part in parts:
        stores = regions.setdefault(
            part["region_id"], (part["region_id"], part["r_name"], [])
        )[2]
        for store in part["stores"]:
            if stores and stores[-1]["store_id"] == store["store_id"]:
                stores[-1]["lines"] += store["lines"]
            else:
                stores.append(deepcopy(store))
    return regions.values()


@pytest.fixture(scope="module")
def split_and_whole(spark, odd_dir, tmp_path_factory):
    """Return two directories with the same archive: up to seven lines per row, and one row per region.

    The archive contains the flat sales at prices that have since changed.
    """
    split_dir, unsplit_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("split", "whole")
    )
    nested_merge_sales(spark, odd_dir, split_dir, lines_per_row=7)
    tables = generate_edge_case_tables()
    tables["snow_product"] = [
        (*row[:2], row[2] and row[2] // 2) for row in tables["snow_product"]
    ]
    write_tables(split_dir, **tables)
    tables["region_objects"] = reassemble_regions(
        collect_region_objects(read_regions(spark, split_dir))
    )
    return split_dir, write_tables(unsplit_dir, **tables)


@pytest.mark.parametrize(
    "reader",
    [
        *(
            nested.nested_region_value,
            nested.nested_region_line_counts,
            nested.nested_period_qty,
        ),
        *(nested.nested_region_subset_stats, nested.nested_high_volume_regions),
        *(nested.unnest_sales, nested.store_total_value, nested.region_totals),
        *(nested_table_io, nested_period_slice, nested_reprice, nested_merge_sales),
        *(nested_to_snowflake, sales_at_historic_prices),
        *(row_counts, profile_nested, check_primary_key, reconcile_archive),
    ],
)
def test_reader_results_match_for_split_and_unsplit_tables(
    spark, split_and_whole, reader
):
    split_dir, unsplit_dir = split_and_whole
    assert_matches_sql(reader(spark, split_dir), reader, unsplit_dir)


@pytest.mark.parametrize(
    "change", [nested_reprice, partial(nested_period_slice, lines_per_row=7)]
)
def test_maintenance_preserves_schema_and_row_size_limit_of_split_table(
    spark, split_and_whole, out_dir, change
):
    change(spark, split_and_whole[0], out_dir)
    stored_df = read_table(spark, out_dir, REGION_OBJECTS)
    assert (
        stored_df.schema == read_table(spark, split_and_whole[0], REGION_OBJECTS).schema
    )
    assert all(
        sum(len(s["lines"]) for s in row["stores"]) <= 7
        for row in collect_region_objects(stored_df)
    )


def test_duplicate_part_violates_primary_key(spark, split_and_whole, in_dir):
    parts_df = read_regions(spark, split_and_whole[0])
    duplicates_df = parts_df.where("part_no = 2")
    input_dir = write_tables(in_dir, **dict.fromkeys(generate_edge_case_tables(), []))
    Warehouse(spark, input_dir).write(
        REGION_OBJECTS.name, parts_df.union(duplicates_df)
    )
    expected = [
        ("region_objects", *key, 2, 1)
        for key in rows_of(duplicates_df.select("region_id"))
    ]
    assert rows_of(check_primary_key(spark, input_dir)) == expected != []


def test_archive_job_limits_row_size_and_can_be_rerun(spark, odd_dir, out_dir):
    for _ in range(2):
        totals_df = nested_archive_job(spark, odd_dir, out_dir, lines_per_row=9)
        assert_matches_sql(totals_df, nested_archive_job, odd_dir)
    stored_rows = collect_region_objects(read_regions(spark, out_dir))
    assert all(
        sum(len(store["lines"]) for store in row["stores"]) <= 9 for row in stored_rows
    )
    counts = dict(rows_of(Warehouse(spark, out_dir).read("row_counts")))
    counts_by_depth = [
        (1, counts["region_objects.region"]),
        (2, counts["region_objects.store"]),
    ]
    assert counts_by_depth == rows_of(totals_df.groupBy("depth").count())


def test_profile_reads_each_nested_field_once(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", get_query_plan(profile_nested(session, odd_dir)))
    )
    fields = "r_name store_id s_name sale_id qty sale_date product_id p_name unit_price".split()
    assert [read_schemas.count(f"{field}:") for field in fields] == [1] * len(fields)


def test_nesting_joins_products_once(spark, odd_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        upkeep, "nest", lambda *args: plans.append(get_query_plan(args[2])) or 1 / 0
    )
    with pytest.raises(ZeroDivisionError):
        nest_sales(spark, odd_dir)
    assert "Scan parquet" in plans[0] and "Join" not in plans[0]


@pytest.mark.parametrize("piece_size", [1, 100])
def test_region_pieces_round_trip_losslessly(
    spark, odd_dir, out_dir, archive, piece_size
):
    piece_stats_df = nested_table_io(spark, odd_dir, out_dir, piece_size=piece_size)
    assert max(row.line_count for row in piece_stats_df.collect()) == piece_size
    assert (
        collect_region_objects(
            restore_regions(Warehouse(spark, out_dir).read("region_pieces"))
        )
        == archive
    )


def test_repricing_updates_only_embedded_products(at_scale, odd_dir, archive):
    current_products = {
        row["product_id"]: row
        for row in query(odd_dir, "FROM snow_product").to_pylist()
    }
    expected = deepcopy(archive)
    for line in (
        line for store in flatten_stores(expected) for line in store["lines"] or []
    ):
        if line and line["prod"]:
            line["prod"] = current_products.get(
                line["prod"]["product_id"], line["prod"]
            )

    regions_df, products_df = (
        read_table(at_scale, odd_dir, t) for t in (REGION_OBJECTS, SNOW_PRODUCT)
    )
    repriced_df = refresh_product_copies(
        regions_df, build_price_lists(regions_df, products_df)
    )
    assert "Aggregate" not in get_query_plan(
        repriced_df
    ) and "Generate" not in get_query_plan(repriced_df)
    assert collect_region_objects(repriced_df) == expected != archive
    assert repriced_df.schema.simpleString() == regions_df.schema.simpleString()
    assert (
        collect_region_objects(
            refresh_product_copies(
                repriced_df, build_price_lists(repriced_df, products_df)
            )
        )
        == expected
    )


def test_period_slice_preserves_parents_and_is_idempotent(
    spark, odd_dir, tmp_path, archive
):
    def is_in_period(line):
        return (
            line
            and line["sale_date"]
            and PERIOD_START <= line["sale_date"] < PERIOD_END
        )

    expected = deepcopy(archive)
    for store in flatten_stores(expected):
        store["lines"] = store["lines"] and list(filter(is_in_period, store["lines"]))

    first_run_dir = str(tmp_path / "once")
    second_run_dir = str(tmp_path / "twice")
    nested_period_slice(spark, odd_dir, first_run_dir)
    nested_period_slice(spark, first_run_dir, second_run_dir)
    for output_dir in (first_run_dir, second_run_dir):
        assert (
            collect_region_objects(read_table(spark, output_dir, REGION_OBJECTS))
            == expected
        )


def test_merge_preserves_childless_parents_and_is_idempotent(spark, odd_dir, out_dir):
    nested_merge_sales(spark, odd_dir, out_dir, lines_per_row=25)
    first_run_rows = collect_region_objects(read_table(spark, out_dir, REGION_OBJECTS))
    second_run_df = nested_merge_sales(spark, odd_dir, out_dir, lines_per_row=25)

    assert rows_of(second_run_df.select("origin").distinct()) == [
        ("kept",),
        ("updated",),
    ]
    assert (
        collect_region_objects(read_table(spark, out_dir, REGION_OBJECTS))
        == first_run_rows
    )
    for parents_sql in (
        "SELECT region_id, r_name FROM region_objects",
        "SELECT region_id, unnest(stores).store_id FROM region_objects",
    ):
        assert set(rows_of(query(odd_dir, parents_sql))) < set(
            rows_of(query(out_dir, parents_sql))
        )
