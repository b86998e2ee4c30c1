WITH last_sales AS (
    SELECT product_id, max(full_date) AS last_sold
    FROM fact_sales
    JOIN dim_calendar USING (calendar_id)
    WHERE quantity_sold > 0
    GROUP BY ALL
),
idle AS (
    SELECT *, (max(last_sold) OVER () - last_sold)::INTEGER AS idle_days FROM last_sales
)
SELECT product_id, category_name, last_sold, idle_days
FROM dim_product
LEFT JOIN idle USING (product_id)
WHERE last_sold IS NULL OR idle_days >= 90
