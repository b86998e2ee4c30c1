WITH volumes(table_name, row_count, minimum_rows) AS (
    SELECT 'dim_calendar', count(*), 20::BIGINT FROM dim_calendar
    UNION ALL
    SELECT 'dim_product', count(*), 20::BIGINT FROM dim_product
    UNION ALL
    SELECT 'dim_store', count(*), 20::BIGINT FROM dim_store
    UNION ALL
    SELECT 'fact_sales', count(*), 100000::BIGINT FROM fact_sales
)
SELECT *, if(row_count >= minimum_rows, 'met', 'short') AS status
FROM volumes
ORDER BY table_name
