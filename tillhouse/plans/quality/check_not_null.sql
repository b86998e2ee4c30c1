WITH counted(table_name, row_count, column_name, value_count) AS (
    SELECT 'dim_calendar', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM dim_calendar)
    UNPIVOT (filled FOR name IN (* EXCLUDE (n)))
    UNION ALL
    SELECT 'dim_product', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM dim_product)
    UNPIVOT (filled FOR name IN (* EXCLUDE (n)))
    UNION ALL
    SELECT 'dim_store', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM dim_store)
    UNPIVOT (filled FOR name IN (* EXCLUDE (n)))
    UNION ALL
    SELECT 'fact_sales', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM fact_sales)
    UNPIVOT (filled FOR name IN (* EXCLUDE (n)))
    UNION ALL
    SELECT 'snow_region', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM snow_region)
    UNPIVOT (filled FOR name IN (* EXCLUDE (n)))
    UNION ALL
    SELECT 'snow_store', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM snow_store)
    UNPIVOT (filled FOR name IN (* EXCLUDE (n)))
    UNION ALL
    SELECT 'snow_product', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM snow_product)
    UNPIVOT (filled FOR name IN (* EXCLUDE (n)))
    UNION ALL
    SELECT 'snow_sale', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM snow_sale)
    UNPIVOT (filled FOR name IN (* EXCLUDE (n)))
)
SELECT table_name, column_name, row_count, row_count - value_count AS null_count
FROM counted
WHERE column_name NOT IN ('iso_week_no', 'sku_code', 'store_type', 'discount_pct')
