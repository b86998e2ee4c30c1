-- The sums are exact whole numbers, with the discount in hundredths.
WITH points AS (
    SELECT category_name, (discount_pct * 100)::HUGEINT AS x, quantity_sold::HUGEINT AS y
    FROM fact_sales
    JOIN dim_product USING (product_id)
    WHERE quantity_sold BETWEEN 0 AND 99999999 AND discount_pct BETWEEN 0 AND 100
),
moments AS (
    SELECT category_name, count(*) AS n,
           nullif(n * sum(x * x) - sum(x) * sum(x), 0)::DOUBLE AS xx,
           nullif(n * sum(y * y) - sum(y) * sum(y), 0)::DOUBLE AS yy,
           (n * sum(x * y) - sum(x) * sum(y))::DOUBLE AS xy,
           (sum(y) * sum(x * x) - sum(x) * sum(x * y)) / xx AS a,
           100 * xy / xx AS b,
           xy / xx * xy / yy AS explained
    FROM points
    GROUP BY category_name
)
SELECT category_name, n AS train_rows,
       if(abs(a) < 1e-9, 0, a) AS intercept,
       if(abs(b) < 1e-9, 0, b) AS slope,
       if(explained < 1e-9, 0, explained) AS r_squared
FROM moments
