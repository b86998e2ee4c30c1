WITH groups AS (
    SELECT year_no, category_name, count(*) AS n, list(unit_price ORDER BY unit_price) AS prices
    FROM fact_sales
    JOIN dim_calendar USING (calendar_id)
    JOIN dim_product USING (product_id)
    WHERE unit_price IS NOT NULL
    GROUP BY ALL
)
SELECT year_no, category_name, n AS cnt_rows,
       prices[(n + 3) // 4] AS lower_quartile,
       prices[(n + 1) // 2] AS median_price,
       prices[(3 * n + 3) // 4] AS upper_quartile
FROM groups
