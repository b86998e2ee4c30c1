WITH amounts AS (
    SELECT product_id, sum(line_amount) AS sum_amount
    FROM fact_sales
    JOIN dim_product USING (product_id)
    GROUP BY ALL
    HAVING sum(line_amount) > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS place,
           sum(sum_amount) OVER best_first AS cumulative_amount,
           sum(sum_amount) OVER () AS revenue
    FROM amounts
    WINDOW best_first AS (ORDER BY sum_amount DESC, product_id)
)
SELECT * EXCLUDE (revenue),
       CASE WHEN (cumulative_amount - sum_amount) * 100 < revenue * 80 THEN 'A'
            WHEN (cumulative_amount - sum_amount) * 100 < revenue * 95 THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM ranked
