WITH RECURSIVE links AS (
    SELECT a.product_id AS src, b.product_id AS dst
    FROM dim_product AS a JOIN dim_product AS b USING (sku_code)
    WHERE sku_code <> ''
    UNION
    SELECT a.product_id, b.product_id
    FROM dim_product AS a JOIN dim_product AS b USING (product_name)
    WHERE product_name <> ''
),
reachable(product_id, other) AS (
    SELECT product_id, product_id FROM dim_product
    UNION
    SELECT product_id, dst FROM reachable JOIN links ON src = other
),
amounts AS (
    SELECT product_id AS other, sum(line_amount) AS amount FROM fact_sales GROUP BY ALL
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size,
       coalesce(sum(amount), 0) AS group_amount
FROM reachable
LEFT JOIN amounts USING (other)
GROUP BY product_id
