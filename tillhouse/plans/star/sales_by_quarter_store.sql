SELECT quarter_no, store_name, count(*) AS cnt_sales, sum(quantity_sold)::BIGINT AS sum_qty
FROM fact_sales
JOIN dim_calendar USING (calendar_id)
JOIN dim_store USING (store_id)
GROUP BY ALL
ORDER BY quarter_no NULLS LAST, store_name NULLS LAST
