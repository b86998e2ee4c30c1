"""Tests for merging changes into a table written by an earlier job."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    assert_matches_sql,
    assert_results_equal,
    list_data_files,
    with_read_counter,
    get_query_plan,
    rows_of,
    write_tables,
)
from tillhouse.operators import archive, hot_keys, nesting
from tillhouse.operators.bitmaps import build_bitmaps
from tillhouse.operators.nesting import flatten_nested
from tillhouse.plans.loading.conversion import snowflake_to_star
from tillhouse.plans.loading.corrections import merge_sale_changes
from tillhouse.plans.nested.upkeep import nest_sales, nested_merge_sales
from tillhouse.session import default_setting
from tillhouse.sources.readers import (
    literal_rows,
    locate_table,
    read_regions,
    read_snapshot_stream,
)
from tillhouse.sources.tables import FACT_SALES, SALE_LINE_STRUCT, REGION_OBJECTS
from tillhouse.sources.warehouse import Warehouse

MAX_RECORDS_PER_FILE_KEY = "spark.sql.files.maxRecordsPerFile"


@pytest.fixture(params=["spark", "at_scale"])
def session(request):
    return request.getfixturevalue(request.param)


def sale(sale_id, quantity=1):
    return (sale_id, 1, 1, 1, quantity, Decimal(2), Decimal(0), Decimal(2 * quantity))


def changes(output_dir, *change_records):
    rows = [
        (change_id, datetime(2020, 1, 1), operation, *row[:-1])
        for change_id, (operation, row) in enumerate(change_records)
    ]
    return write_tables(output_dir, sale_changes=rows)


def write_two_rows_per_file(spark, warehouse_dir, sale_ids):
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.create(FACT_SALES)
    facts_df = literal_rows(spark, map(sale, sale_ids), FACT_SALES.schema.toDDL())
    with default_setting(spark, MAX_RECORDS_PER_FILE_KEY, "2"):
        warehouse.write(FACT_SALES.name, facts_df.coalesce(1))
    return warehouse


def test_consecutive_merges_produce_plain_external_table(session, tmp_path, out_dir):
    warehouse = write_two_rows_per_file(session, out_dir, [1, 2, 3, None, 3, 4, 5, 6])
    first_batch_dir = changes(tmp_path / "monday", ("U", sale(3, 30)), ("I", sale(7)))
    merged_df = merge_sale_changes(session, first_batch_dir, out_dir)
    assert rows_of(merged_df) == [
        sale(1),
        sale(2),
        sale(3, 30),
        *map(sale, [4, 5, 6, 7, None]),
    ]
    assert_results_equal(session.table(f"{warehouse.database}.fact_sales"), merged_df)

    second_batch_dir = changes(tmp_path / "tuesday", ("D", sale(1)), ("D", sale(7)))
    merged_df = merge_sale_changes(session, second_batch_dir, out_dir)
    assert rows_of(merged_df) == [sale(2), sale(3, 30), *map(sale, [4, 5, 6, None])]
    assert len({path.parent for path in list_data_files(out_dir, FACT_SALES.name)}) == 1
    assert (
        session.catalog.getTable(f"{warehouse.database}.fact_sales").tableType
        == "EXTERNAL"
    )


@pytest.mark.parametrize("new_ids", [[], [9]], ids=["no changes", "only an insert"])
def test_merge_without_matches_preserves_existing_sales(
    spark, in_dir, out_dir, new_ids
):
    write_two_rows_per_file(spark, out_dir, [1, 2, 3])
    inserts_dir = changes(in_dir, *(("I", sale(sale_id)) for sale_id in new_ids))
    merged_df = merge_sale_changes(spark, inserts_dir, out_dir)
    assert rows_of(merged_df) == list(map(sale, [1, 2, 3, *new_ids]))


def test_stream_skips_files_replaced_by_merge(spark, tmp_path, in_dir, out_dir):
    write_two_rows_per_file(spark, out_dir, [1, 2, 3, 4])
    merged_df = merge_sale_changes(spark, changes(in_dir, ("U", sale(3, 30))), out_dir)
    stream_df = read_snapshot_stream(
        spark, locate_table(spark, out_dir, FACT_SALES), files_per_batch=10
    )
    writer = stream_df.writeStream.format("memory").queryName("merged_facts")
    writer.option("checkpointLocation", str(tmp_path / "progress"))
    writer.trigger(availableNow=True).start().awaitTermination()
    assert_results_equal(spark.table("merged_facts"), merged_df)


def test_merge_rebuilds_only_regions_with_added_or_removed_lines(
    session, tmp_path, out_dir, monkeypatch
):
    def write_extracts(name, *sale_store_ids):
        return write_tables(
            tmp_path / name,
            snow_region=[(n, f"Region {n}") for n in range(1, 7)],
            snow_store=[(n, n, f"Store {n}") for n in range(1, 7)],
            snow_product=[(1, "Tea", Decimal(2))],
            snow_sale=[(*ids, 1, 5, date(2020, 1, 1)) for ids in sale_store_ids],
        )

    nest_sales(
        session, write_extracts("history", *((10 * n, n) for n in range(1, 7))), out_dir
    )
    rebuilt_regions = []
    original_merge_lines = archive.merge_lines

    def spy_merge_lines(regions_df, *args):
        rebuilt_regions.extend(rows_of(regions_df.select("region_id")))
        return original_merge_lines(regions_df, *args)

    monkeypatch.setattr(archive, "merge_lines", spy_merge_lines)
    # Sale 10 moves from region 1 to region 6.
    nested_merge_sales(session, write_extracts("today", (10, 6), (61, 6)), out_dir)
    lines_df = flatten_nested(read_regions(session, out_dir)).select(
        "region_id", "line_pos", "sale_id"
    )
    unchanged_rows = [(n, 1, 10 * n) for n in range(2, 6)]
    assert rows_of(lines_df) == [
        (1, None, None),
        *unchanged_rows,
        (6, 1, 10),
        (6, 2, 60),
        (6, 3, 61),
    ]
    assert rebuilt_regions == [(1,), (6,)]


def merge_sales_and_count_reads(session, archived_regions, sales, stores):
    """Merge (region_id, store_id, sale_id) tuples; return the merged rows and incoming row read count."""
    regions_df = session.createDataFrame(archived_regions, REGION_OBJECTS.schema)
    line_schema = (
        f"region_id bigint, store_id bigint, line {SALE_LINE_STRUCT.simpleString()}"
    )
    lines_df = literal_rows(
        session, [(*key, {"sale_id": sale_id}) for *key, sale_id in sales], line_schema
    )
    id_bitmaps_df = build_bitmaps(lines_df.select("line.sale_id"), [], "sale_id")
    store_schema = "region_id bigint, r_name string, store_id bigint, s_name string"
    incoming_df, read_counter = with_read_counter(lines_df)
    merged_df = archive.merge_lines(
        regions_df,
        incoming_df,
        id_bitmaps_df,
        literal_rows(session, stores, store_schema),
        10,
    )
    rows = rows_of(
        flatten_nested(merged_df).select(
            "region_id", "r_name", "store_id", "s_name", "sale_id"
        )
    )
    return rows, read_counter.value


def test_merge_reads_lines_only_for_counting_large_store_selection_and_nesting(
    at_scale, monkeypatch
):
    monkeypatch.setattr(nesting, "LINES_PER_SORT", 10)
    sales = [(1, 1 if sale_id < 30 else 2, sale_id) for sale_id in range(35)]
    rows, read_count = merge_sales_and_count_reads(
        at_scale, [], sales, [(1, "Coast", n, "Corner") for n in (1, 2)]
    )
    assert rows == [
        (1, "Coast", store_id, "Corner", sale_id) for _, store_id, sale_id in sales
    ]
    assert read_count == 3 * len(sales)


def test_merge_preserves_archived_names_and_null_stores_and_adds_only_referenced_parents(
    at_scale,
):
    existing_line = (7, 1, None, None)
    archived_regions = [
        (
            1,
            None,
            [
                (1, None, [existing_line]),
                (1, "Again", []),
                (None, "No id", [existing_line]),
                None,
            ],
        )
    ]
    stores = [
        (1, "Coast", 1, "Corner"),
        (2, "Hills", 2, "Mill"),
        (2, "Hills", 2, "Mill"),
    ]
    stores += [(3, "Plain", 3, "Without sales")]
    rows, _ = merge_sales_and_count_reads(
        at_scale, archived_regions, [(1, 1, 8), (2, 2, 9)], stores
    )
    assert rows == [
        (1, None, 1, None, 7),
        (1, None, 1, None, 8),
        (1, None, None, "No id", 7),
        (2, "Hills", 2, "Mill", 9),
    ]


@pytest.mark.parametrize("job", [nested_merge_sales, snowflake_to_star])
def test_hot_key_detection_does_not_repeat_deduplication(
    at_scale, odd_dir, monkeypatch, job
):
    input_plans = []
    original_hot_keys = hot_keys.hot_keys

    def spy_hot_keys(df, *args):
        input_plans.append(get_query_plan(df))
        return original_hot_keys(df, *args)

    monkeypatch.setattr(hot_keys, "hot_keys", spy_hot_keys)
    assert_matches_sql(job(at_scale, odd_dir), job, odd_dir)
    assert input_plans and not any("Aggregate" in plan for plan in input_plans)


def test_stored_lines_are_tagged_with_origin_in_one_shuffle(at_scale, odd_dir):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*", get_query_plan(nested_merge_sales(at_scale, odd_dir))
    )
    assert len([columns for columns in shuffle_inputs if "sale_id#" in columns]) == 1
