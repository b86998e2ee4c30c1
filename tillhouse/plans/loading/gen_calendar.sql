SELECT i AS calendar_id, DATE '2019-01-01' + (i - 1)::INTEGER AS full_date,
       year(full_date)::INTEGER AS year_no, quarter(full_date)::INTEGER AS quarter_no,
       month(full_date)::INTEGER AS month_no, day(full_date)::INTEGER AS day_no,
       NULL::INTEGER AS iso_week_no
FROM (SELECT row_number() OVER () AS i FROM dim_calendar)
