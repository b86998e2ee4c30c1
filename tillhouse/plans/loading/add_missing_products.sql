WITH sold AS (
    SELECT coalesce(product_id, -1) AS product_id, count(*) AS lines FROM fact_sales GROUP BY ALL
),
missing AS (
    (SELECT product_id FROM sold UNION SELECT -1) EXCEPT SELECT product_id FROM dim_product
),
completed AS (
    SELECT *, false AS added FROM dim_product
    UNION ALL
    SELECT product_id, 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', NULL, true FROM missing
)
SELECT completed.*, coalesce(lines, 0) AS line_count
FROM completed
LEFT JOIN sold USING (product_id)
