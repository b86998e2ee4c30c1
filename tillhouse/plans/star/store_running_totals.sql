WITH daily AS (
    SELECT store_id, full_date, coalesce(sum(line_amount), 0) AS day_amount
    FROM fact_sales
    JOIN dim_calendar USING (calendar_id)
    WHERE store_id IS NOT NULL AND full_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(day_amount) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) AS week_amount,
       sum(day_amount) OVER by_day AS running_amount,
       (full_date - lag(full_date) OVER by_day)::INTEGER AS days_since_previous
FROM daily
WINDOW by_day AS (PARTITION BY store_id ORDER BY full_date)
