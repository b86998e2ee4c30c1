WITH keyed(key_column, key_value, sale_id, qty) AS (
    SELECT 'store_id', store_id::VARCHAR, sale_id, qty FROM snow_sale
    UNION ALL
    SELECT 'product_id', product_id::VARCHAR, sale_id, qty FROM snow_sale
    UNION ALL
    SELECT 'sale_date', sale_date::VARCHAR, sale_id, qty FROM snow_sale
)
SELECT key_column, key_value, count(*) AS line_count, sum(qty)::BIGINT AS total_qty,
       min(sale_id) AS first_sale_id, max(sale_id) AS last_sale_id
FROM keyed
GROUP BY ALL
