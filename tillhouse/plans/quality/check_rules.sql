WITH findings(table_name, column_name, violation_count, lowest, highest) AS (
    SELECT 'dim_calendar', 'quarter_no', count(*), min(quarter_no), max(quarter_no)
    FROM dim_calendar WHERE quarter_no NOT BETWEEN 1 AND 4
    UNION ALL
    SELECT 'dim_calendar', 'month_no', count(*), min(month_no), max(month_no)
    FROM dim_calendar WHERE month_no NOT BETWEEN 1 AND 12
    UNION ALL
    SELECT 'dim_calendar', 'day_no', count(*), min(day_no), max(day_no)
    FROM dim_calendar WHERE day_no NOT BETWEEN 1 AND 31
    UNION ALL
    SELECT 'fact_sales', 'quantity_sold', count(*), min(quantity_sold), max(quantity_sold)
    FROM fact_sales WHERE quantity_sold < 0
    UNION ALL
    SELECT 'fact_sales', 'unit_price', count(*), min(unit_price), max(unit_price)
    FROM fact_sales WHERE unit_price < 0
    UNION ALL
    SELECT 'fact_sales', 'discount_pct', count(*), min(discount_pct), max(discount_pct)
    FROM fact_sales WHERE discount_pct NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT 'snow_product', 'unit_price', count(*), min(unit_price), max(unit_price)
    FROM snow_product WHERE unit_price < 0
    UNION ALL
    SELECT 'snow_sale', 'qty', count(*), min(qty), max(qty)
    FROM snow_sale WHERE qty < 1
)
SELECT table_name, column_name, violation_count,
       lowest::DECIMAL(14, 2) AS lowest_bad, highest::DECIMAL(14, 2) AS highest_bad
FROM findings
