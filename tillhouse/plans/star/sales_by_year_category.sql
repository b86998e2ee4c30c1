SELECT year_no, category_name,
       sum(line_amount) AS sum_amount, count(*) AS cnt_rows, sum(quantity_sold)::BIGINT AS sum_qty
FROM fact_sales
JOIN dim_calendar USING (calendar_id)
JOIN dim_product USING (product_id)
GROUP BY ALL
ORDER BY year_no NULLS LAST, category_name NULLS LAST
