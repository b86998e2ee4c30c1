WITH totals AS (
    SELECT (4 - bit_count(grouping(country_name, region_name, city_name, store_id)))::INTEGER
               AS depth,
           country_name, region_name, city_name, store_id,
           sum(line_amount) AS sum_amount, count(*) AS cnt_rows
    FROM fact_sales
    JOIN dim_store USING (store_id)
    GROUP BY ROLLUP (country_name, region_name, city_name, store_id)
    HAVING count(*) > 0
)
SELECT *,
       CASE WHEN depth > 0
           THEN sum_amount::DOUBLE / nullif(sum(sum_amount) OVER siblings, 0)::DOUBLE
       END AS share_of_parent
FROM totals
WINDOW siblings AS (PARTITION BY depth, [country_name, region_name, city_name][1:depth - 1])
