WITH marked AS (
    SELECT *, date_trunc('month', sale_date)::DATE AS month_start,
           coalesce(month_start IN (DATE '2019-03-01', DATE '2019-04-01'), false) AS reloaded
    FROM snow_sale
),
stored AS (
    SELECT * FROM marked WHERE NOT reloaded
    UNION ALL
    SELECT DISTINCT * FROM marked WHERE reloaded AND qty > 0
)
SELECT month_start, store_id, count(*) AS line_count, sum(qty)::BIGINT AS total_qty
FROM stored
GROUP BY ALL
