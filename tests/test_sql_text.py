"""Run typical ad hoc SQL over full tables and compare the results with DuckDB."""

import pytest

from tests.support import assert_results_equal, query, rows_of
from tillhouse.functions.sql import register_functions
from tillhouse.plans.nested.reports import nested_period_qty, region_totals
from tillhouse.plans.snowflake.reports import region_value
from tillhouse.plans.summaries.stored import summary_year_category
from tillhouse.sql import register_tables, run_sql

PORTABLE_STATEMENTS = {
    "filters": """
        SELECT sale_id, qty * 2 AS doubled FROM snow_sale
        WHERE qty BETWEEN 1 AND 9 AND qty <> 4 AND month(sale_date) IN (3, 4, 12)
          AND sale_date >= DATE '2018-03-01' AND sale_date < DATE '2020-05-01'
          AND store_id IS NOT NULL""",
    "text": """
        SELECT upper(brand_name) || '-' || lpad(CAST(product_id AS STRING), 6, '0'),
               chr(CAST(65 + product_id % 5 AS INTEGER)),
               CAST(CAST(product_id AS VARCHAR(20)) AS BIGINT), coalesce(sku_code, 'none')
        FROM dim_product WHERE upper(category_name) LIKE 'GARD%'""",
    "numbers": """
        SELECT round(unit_price * (100 - discount_pct) * 0.01, 2), floor(unit_price),
               sign(line_amount) * floor(abs(line_amount)), quantity_sold / 4, quantity_sold % 4
        FROM fact_sales""",
    "dates": """
        SELECT full_date + day_no, year(full_date), quarter(full_date), month(full_date),
               day(full_date)
        FROM dim_calendar""",
    "groups": """
        WITH lines AS (
            SELECT * FROM fact_sales JOIN dim_calendar USING (calendar_id)
            JOIN dim_store USING (store_id)
        )
        SELECT region_name, count(*), sum(line_amount), avg(quantity_sold), max(store_name),
               max(CASE WHEN year_no = 2018 THEN line_amount END),
               max(CASE year_no WHEN 2030 THEN line_amount END)
        FROM lines GROUP BY region_name HAVING sum(quantity_sold) > 500""",
    "unions": """
        SELECT 'sales', count(*) FROM snow_sale
        UNION ALL SELECT 'stores', count(*) FROM (SELECT store_id FROM snow_store)
        UNION ALL SELECT * FROM (VALUES ('fixed', 1), ('fixed', 1))""",
}

REPORT_SQL = {
    region_value: """
        SELECT area.region_id, sum(line_value(item.unit_price, sale.qty)) AS total_value
        FROM snow_sale AS sale, snow_product AS item, snow_store AS shop, snow_region AS area
        WHERE sale.product_id = item.product_id AND sale.store_id = shop.store_id
          AND shop.region_id = area.region_id
        GROUP BY ALL""",
    nested_period_qty: """
        SELECT sum(line.qty) AS total_qty
        FROM region_objects, LATERAL explode(stores) AS s(store),
             LATERAL explode(store.lines) AS l(line)
        WHERE line.sale_date BETWEEN DATE '2019-03-01' AND DATE '2019-04-30'
          AND product_revenue(line.prod, line.qty) >= 0""",
    region_totals: """
        SELECT region_id, region_label(region_id) AS region_label,
               region_total_value(stores) AS total_value, region_total_qty(stores) AS total_qty
        FROM region_objects""",
}


@pytest.fixture(scope="module")
def session(spark, small_dir):
    session = spark.newSession()
    register_tables(session, small_dir)
    register_functions(session)
    return session


@pytest.mark.parametrize("form", PORTABLE_STATEMENTS)
def test_portable_sql_matches_duckdb(session, small_dir, form):
    statement = PORTABLE_STATEMENTS[form]
    expected = rows_of(query(small_dir, statement))
    assert expected and rows_of(session.sql(statement)) == expected


@pytest.mark.parametrize("report", REPORT_SQL)
def test_sql_reports_match_dataframe_reports(session, small_dir, report):
    assert_results_equal(session.sql(REPORT_SQL[report]), report(session, small_dir))


def test_run_sql_queries_stored_tables(spark, small_dir, out_dir):
    summary_df = summary_year_category(spark, small_dir, out_dir)
    assert_results_equal(
        run_sql(spark.newSession(), out_dir, "TABLE summary_year_category"), summary_df
    )
