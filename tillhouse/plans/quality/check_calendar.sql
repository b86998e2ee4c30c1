WITH entries AS (
    SELECT calendar_id, full_date,
           if(full_date IS NULL, 'no_date', concat_ws(',',
               if(calendar_id > min(calendar_id) OVER same_date, 'repeated_date', NULL),
               if(year_no = year(full_date), NULL, 'year_no'),
               if(quarter_no = quarter(full_date), NULL, 'quarter_no'),
               if(month_no = month(full_date), NULL, 'month_no'),
               if(day_no = day(full_date), NULL, 'day_no'))) AS faults
    FROM dim_calendar
    WINDOW same_date AS (PARTITION BY full_date)
)
SELECT *, (SELECT count(*) FROM fact_sales WHERE calendar_id = entries.calendar_id) AS line_count
FROM entries
WHERE faults <> ''
