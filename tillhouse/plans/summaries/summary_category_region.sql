WITH categories AS (
    SELECT year_no, category_name,
           sum(line_amount) AS total_amount, count(*) AS cnt_rows,
           sum(quantity_sold)::BIGINT AS sum_qty
    FROM fact_sales
    JOIN dim_calendar USING (calendar_id)
    JOIN dim_product USING (product_id)
    GROUP BY ALL
),
regions AS (
    SELECT year_no, month_no, region_name,
           sum(line_amount) AS total_amount, count(*) AS cnt_rows,
           sum(quantity_sold)::BIGINT AS sum_qty
    FROM fact_sales
    JOIN dim_calendar USING (calendar_id)
    JOIN dim_store USING (store_id)
    GROUP BY ALL
)
SELECT year_no, category_name, region_name,
       categories.total_amount AS amount_by_category_year,
       regions.total_amount AS amount_by_region_month,
       categories.sum_qty AS qty_by_category,
       regions.sum_qty AS qty_by_region_month
FROM categories
JOIN regions USING (year_no)
