WITH years AS (
    SELECT DISTINCT sale_id, year_no FROM fact_sales JOIN dim_calendar USING (calendar_id)
),
categories AS (
    SELECT DISTINCT sale_id, category_name FROM fact_sales JOIN dim_product USING (product_id)
),
countries AS (
    SELECT DISTINCT sale_id, country_name FROM fact_sales JOIN dim_store USING (store_id)
)
SELECT year_no, category_name, country_name, count(*) AS sale_count
FROM years
JOIN categories USING (sale_id)
JOIN countries USING (sale_id)
WHERE year_no IS NOT NULL AND category_name IS NOT NULL AND country_name IS NOT NULL
GROUP BY ALL
