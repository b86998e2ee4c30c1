WITH monthly AS (
    SELECT region_name, year_no, month_no, coalesce(sum(line_amount), 0) AS amount
    FROM fact_sales
    JOIN dim_calendar USING (calendar_id)
    JOIN dim_store USING (store_id)
    WHERE year_no IS NOT NULL AND month_no IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
       earlier.amount AS prior_amount,
       CASE WHEN earlier.amount > 0
           THEN (this.amount - earlier.amount)::DOUBLE / earlier.amount::DOUBLE
       END AS growth,
       sum(this.amount) OVER (PARTITION BY this.region_name, this.year_no ORDER BY this.month_no)
           AS year_to_date
FROM monthly AS this
LEFT JOIN monthly AS earlier
    ON earlier.region_name IS NOT DISTINCT FROM this.region_name
   AND earlier.month_no = this.month_no
   AND earlier.year_no = this.year_no::BIGINT - 1
