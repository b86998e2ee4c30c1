SELECT key_column, key_value, count(DISTINCT sale_id) AS sale_count
FROM fact_sales
UNPIVOT INCLUDE NULLS (key_value FOR key_column IN (calendar_id, product_id, store_id))
WHERE sale_id IS NOT NULL
GROUP BY ALL
