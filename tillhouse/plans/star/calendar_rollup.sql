SELECT (4 - bit_count(grouping(year_no, quarter_no, month_no, day_no)))::INTEGER AS depth,
       year_no, quarter_no, month_no, day_no,
       sum(line_amount) AS sum_amount, count(*) AS cnt_rows, sum(quantity_sold)::BIGINT AS sum_qty
FROM fact_sales
JOIN dim_calendar USING (calendar_id)
GROUP BY ROLLUP (year_no, quarter_no, month_no, day_no)
HAVING count(*) > 0
