WITH statistics(table_name, column_name, found) AS (
    SELECT 'dim_calendar', * FROM (
        SELECT {n: count(*), filled: count(COLUMNS(*)), different: count(DISTINCT COLUMNS(*)),
                low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR} AS "\0"
        FROM dim_calendar
    ) UNPIVOT (found FOR name IN (*))
    UNION ALL
    SELECT 'dim_product', * FROM (
        SELECT {n: count(*), filled: count(COLUMNS(*)), different: count(DISTINCT COLUMNS(*)),
                low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR} AS "\0"
        FROM dim_product
    ) UNPIVOT (found FOR name IN (*))
    UNION ALL
    SELECT 'dim_store', * FROM (
        SELECT {n: count(*), filled: count(COLUMNS(*)), different: count(DISTINCT COLUMNS(*)),
                low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR} AS "\0"
        FROM dim_store
    ) UNPIVOT (found FOR name IN (*))
    UNION ALL
    SELECT 'fact_sales', * FROM (
        SELECT {n: count(*), filled: count(COLUMNS(*)), different: count(DISTINCT COLUMNS(*)),
                low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR} AS "\0"
        FROM fact_sales
    ) UNPIVOT (found FOR name IN (*))
    UNION ALL
    SELECT 'snow_region', * FROM (
        SELECT {n: count(*), filled: count(COLUMNS(*)), different: count(DISTINCT COLUMNS(*)),
                low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR} AS "\0"
        FROM snow_region
    ) UNPIVOT (found FOR name IN (*))
    UNION ALL
    SELECT 'snow_store', * FROM (
        SELECT {n: count(*), filled: count(COLUMNS(*)), different: count(DISTINCT COLUMNS(*)),
                low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR} AS "\0"
        FROM snow_store
    ) UNPIVOT (found FOR name IN (*))
    UNION ALL
    SELECT 'snow_product', * FROM (
        SELECT {n: count(*), filled: count(COLUMNS(*)), different: count(DISTINCT COLUMNS(*)),
                low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR} AS "\0"
        FROM snow_product
    ) UNPIVOT (found FOR name IN (*))
    UNION ALL
    SELECT 'snow_sale', * FROM (
        SELECT {n: count(*), filled: count(COLUMNS(*)), different: count(DISTINCT COLUMNS(*)),
                low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR} AS "\0"
        FROM snow_sale
    ) UNPIVOT (found FOR name IN (*))
)
SELECT table_name, column_name, found.n AS row_count, found.n - found.filled AS null_count,
       found.different AS distinct_count, found.low AS min_value, found.high AS max_value
FROM statistics
