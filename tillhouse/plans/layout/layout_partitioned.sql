WITH daily AS (
    SELECT calendar_id, count(*) AS cnt_rows, sum(line_amount) AS sum_amount,
           sum(quantity_sold)::BIGINT AS sum_qty
    FROM fact_sales
    GROUP BY ALL
)
SELECT 'all' AS scope, * FROM daily
UNION ALL
SELECT 'period', daily.*
FROM daily
JOIN dim_calendar USING (calendar_id)
WHERE full_date >= DATE '2019-03-01' AND full_date < DATE '2019-05-01'
