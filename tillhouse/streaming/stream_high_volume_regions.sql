WITH lines AS (
    SELECT region_id, sale_date, qty,
           sum(qty) FILTER (sale_date IS NOT NULL)
               OVER (PARTITION BY region_id ORDER BY sale_date) AS by_end_of_day
    FROM snow_sale
    JOIN snow_product USING (product_id)
    JOIN snow_store USING (store_id)
    JOIN snow_region USING (region_id)
    WHERE qty IS NOT NULL
)
SELECT region_id, sum(qty)::BIGINT AS total_qty,
       min(sale_date) FILTER (by_end_of_day > 15000) AS passed_on
FROM lines
GROUP BY region_id
HAVING total_qty > 15000
