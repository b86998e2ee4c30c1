WITH store_rows AS (SELECT unnest(stores) AS store FROM region_objects),
statistics(level, field_name, found) AS (
    SELECT 'region', * FROM (
        SELECT {n: count(*), filled: count(COLUMNS(*)), different: count(DISTINCT COLUMNS(*)),
                low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR} AS "\0"
        FROM (SELECT region_id, r_name FROM region_objects)
    ) UNPIVOT (found FOR name IN (*))
    UNION ALL
    SELECT 'store', * FROM (
        SELECT {n: count(*), filled: count(COLUMNS(*)), different: count(DISTINCT COLUMNS(*)),
                low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR} AS "\0"
        FROM (SELECT store.store_id, store.s_name FROM store_rows)
    ) UNPIVOT (found FOR name IN (*))
    UNION ALL
    SELECT 'line', * FROM (
        SELECT {n: count(*), filled: count(COLUMNS(*)), different: count(DISTINCT COLUMNS(*)),
                low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR} AS "\0"
        FROM (SELECT unnest(store.lines, recursive := true) FROM store_rows)
    ) UNPIVOT (found FOR name IN (*))
)
SELECT level, field_name, found.n AS row_count, found.n - found.filled AS null_count,
       found.different AS distinct_count, found.low AS min_value, found.high AS max_value
FROM statistics
