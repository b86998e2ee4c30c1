SELECT 'year_category' AS grain, year_no, category_name AS member,
       sum(line_amount) AS total_amount, count(*) AS cnt_rows, sum(quantity_sold)::BIGINT AS sum_qty
FROM fact_sales JOIN dim_calendar USING (calendar_id) JOIN dim_product USING (product_id)
GROUP BY ALL
UNION ALL
SELECT 'category' AS grain, NULL, category_name AS member,
       sum(line_amount) AS total_amount, count(*) AS cnt_rows, sum(quantity_sold)::BIGINT AS sum_qty
FROM fact_sales JOIN dim_calendar USING (calendar_id) JOIN dim_product USING (product_id)
GROUP BY ALL
UNION ALL
SELECT 'year_region' AS grain, year_no, region_name AS member,
       sum(line_amount) AS total_amount, count(*) AS cnt_rows, sum(quantity_sold)::BIGINT AS sum_qty
FROM fact_sales JOIN dim_calendar USING (calendar_id) JOIN dim_store USING (store_id)
GROUP BY ALL
UNION ALL
SELECT 'region' AS grain, NULL, region_name AS member,
       sum(line_amount) AS total_amount, count(*) AS cnt_rows, sum(quantity_sold)::BIGINT AS sum_qty
FROM fact_sales JOIN dim_calendar USING (calendar_id) JOIN dim_store USING (store_id)
GROUP BY ALL
