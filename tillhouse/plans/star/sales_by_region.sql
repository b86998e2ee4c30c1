-- The mean is rounded in whole numbers, because dividing decimals gives a float here.
WITH totals AS (
    SELECT region_name, sum((unit_price * 100)::HUGEINT) AS cents, count(unit_price) AS prices,
           sum(line_amount) AS sum_amount, count(*) AS cnt_rows
    FROM fact_sales
    JOIN dim_store USING (store_id)
    GROUP BY ALL
)
SELECT region_name,
       ((sign(cents) * ((200 * abs(cents) + prices) // nullif(2 * prices, 0)))::BIGINT
        * 0.0001)::DECIMAL(16, 4) AS avg_price,
       sum_amount, cnt_rows
FROM totals
