SELECT year_no, month_no, region_name,
       sum(line_amount) AS total_amount, count(*) AS cnt_rows, sum(quantity_sold)::BIGINT AS sum_qty
FROM fact_sales
JOIN dim_calendar USING (calendar_id)
JOIN dim_store USING (store_id)
GROUP BY ALL
