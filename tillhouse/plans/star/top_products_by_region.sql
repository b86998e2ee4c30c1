WITH amounts AS (
    SELECT year_no, region_name, product_id, product_name, sum(line_amount) AS sum_amount
    FROM fact_sales
    JOIN dim_calendar USING (calendar_id)
    JOIN dim_product USING (product_id)
    JOIN dim_store USING (store_id)
    WHERE line_amount IS NOT NULL
    GROUP BY ALL
)
SELECT year_no, region_name, (row_number() OVER best_first)::INTEGER AS place,
       product_id, product_name, sum_amount
FROM amounts
WINDOW best_first AS (PARTITION BY year_no, region_name ORDER BY sum_amount DESC, product_id)
QUALIFY place <= 10
