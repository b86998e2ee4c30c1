-- Dimension keys are unique in the extracts, so only sales can repeat or conflict.
WITH days AS (
    SELECT *,
           CASE WHEN full_date IS NULL OR list_count([year_no, quarter_no, month_no, day_no]) < 4
                    THEN 'not_null'
                WHEN abs(calendar_id::HUGEINT) > 9999999999 OR abs(year_no::BIGINT) > 9999
                  OR abs(quarter_no::BIGINT) > 9 OR abs(month_no::BIGINT) > 99
                  OR abs(day_no::BIGINT) > 99 OR abs(iso_week_no::BIGINT) > 99 THEN 'width'
                WHEN quarter_no NOT BETWEEN 1 AND 4 OR month_no NOT BETWEEN 1 AND 12
                  OR day_no NOT BETWEEN 1 AND 31 THEN 'range'
                ELSE 'loaded'
           END AS outcome
    FROM dim_calendar
),
products AS (
    SELECT *,
           CASE WHEN list_count([product_name, category_name, subcategory_name, brand_name]) < 4
                    THEN 'not_null'
                WHEN abs(product_id::HUGEINT) > 9999999999 OR length(product_name) > 120
                  OR length(category_name) > 80 OR length(subcategory_name) > 80
                  OR length(brand_name) > 80 OR length(sku_code) > 40 THEN 'width'
                ELSE 'loaded'
           END AS outcome
    FROM dim_product
),
stores AS (
    SELECT *,
           CASE WHEN list_count([store_name, city_name, region_name, country_name]) < 4
                    THEN 'not_null'
                WHEN abs(store_id::HUGEINT) > 9999999999 OR length(store_name) > 120
                  OR length(city_name) > 80 OR length(region_name) > 80
                  OR length(country_name) > 80 OR length(store_type) > 40 THEN 'width'
                ELSE 'loaded'
           END AS outcome
    FROM dim_store
),
sales AS (
    SELECT *,
           CASE WHEN list_count([sale_id, calendar_id, product_id, store_id, quantity_sold]) < 5
                  OR unit_price IS NULL OR line_amount IS NULL THEN 'not_null'
                WHEN abs(sale_id::HUGEINT) > 999999999999 OR abs(calendar_id::HUGEINT) > 9999999999
                  OR abs(product_id::HUGEINT) > 9999999999 OR abs(store_id::HUGEINT) > 9999999999
                  OR abs(quantity_sold::BIGINT) > 99999999 THEN 'width'
                WHEN quantity_sold < 0 OR unit_price < 0 OR discount_pct NOT BETWEEN 0 AND 100
                    THEN 'range'
                WHEN count(*) OVER (PARTITION BY sale_id) > 1 THEN 'primary_key'
                WHEN calendar_id NOT IN (SELECT calendar_id FROM days WHERE outcome = 'loaded')
                  OR product_id NOT IN (SELECT product_id FROM products WHERE outcome = 'loaded')
                  OR store_id NOT IN (SELECT store_id FROM stores WHERE outcome = 'loaded')
                    THEN 'foreign_key'
                ELSE 'loaded'
           END AS outcome
    FROM (SELECT *, count(*) AS copies FROM fact_sales GROUP BY ALL)
),
split AS (
    SELECT DISTINCT feed_id, [trim(part, ' ') FOR part IN string_split(payload, ';')] AS parts
    FROM sale_feed
),
checked AS (
    SELECT feed_id,
           CASE WHEN len(parts) IN (6, 7)
                 AND regexp_full_match(parts[1], '\d{1,12}')
                 AND regexp_full_match(parts[2], '\d{1,10}')
                 AND regexp_full_match(parts[3], '\d{1,10}')
                 AND regexp_full_match(parts[4], '\d{1,10}')
                 AND regexp_full_match(parts[5], '\d{1,8}')
                 AND regexp_full_match(parts[6], '\d{1,10}(\.\d\d?)?')
                 AND regexp_full_match(coalesce(parts[7], ''), '(\d{1,3}(\.\d\d?)?)?')
                THEN parts
           END AS parts
    FROM split
),
parsed AS (
    SELECT feed_id, parts IS NOT NULL AS well_formed,
           parts[1]::BIGINT AS sale_id, parts[2]::BIGINT AS calendar_id,
           parts[3]::BIGINT AS product_id, parts[4]::BIGINT AS store_id,
           parts[5]::INTEGER AS quantity_sold, parts[6]::DECIMAL(12, 2) AS unit_price,
           if(len(parts) = 6, '0', nullif(parts[7], ''))::DECIMAL(5, 2) AS discount_pct,
           coalesce(len(parts) = 6, false) AS discount_defaulted
    FROM checked
),
loaded AS (SELECT * EXCLUDE (copies, outcome) FROM sales WHERE outcome = 'loaded'),
winners AS (
    SELECT *
    FROM sale_changes
    WHERE sale_id IS NOT NULL AND change_kind IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY changed_at DESC, change_id DESC) = 1
),
valid AS (
    SELECT *, round(quantity_sold::DECIMAL(38, 0) * unit_price * (100 - discount_pct) * 0.01, 2)
               AS line_amount
    FROM (FROM parsed UNION ALL BY NAME FROM winners WHERE change_kind <> 'D')
    WHERE abs(sale_id::HUGEINT) <= 999999999999 AND quantity_sold BETWEEN 0 AND 99999999
      AND unit_price >= 0 AND discount_pct BETWEEN 0 AND 100 AND line_amount < 1000000000000
      AND calendar_id IN (SELECT calendar_id FROM days WHERE outcome = 'loaded')
      AND product_id IN (SELECT product_id FROM products WHERE outcome = 'loaded')
      AND store_id IN (SELECT store_id FROM stores WHERE outcome = 'loaded')
),
appended AS (
    FROM loaded
    UNION ALL BY NAME
    FROM valid ANTI JOIN loaded USING (sale_id)
    QUALIFY feed_id = min(feed_id) OVER (PARTITION BY sale_id)
),
applied AS (
    FROM valid WHERE change_id IS NOT NULL UNION ALL BY NAME FROM winners WHERE change_kind = 'D'
),
states AS (
    SELECT false AS updated, * FROM loaded
    UNION ALL BY NAME
    SELECT true AS updated, * FROM appended ANTI JOIN applied USING (sale_id)
    UNION ALL BY NAME
    SELECT true AS updated, * FROM applied WHERE change_kind <> 'D'
)
SELECT year_no, month_no, region_name,
       count(*) FILTER (NOT updated) AS rows_before,
       sum(if(updated, 0, line_amount))::DECIMAL(38, 2) AS amount_before,
       count(*) FILTER (updated) AS rows_after,
       sum(if(updated, line_amount, 0))::DECIMAL(38, 2) AS amount_after
FROM states
JOIN dim_calendar USING (calendar_id)
JOIN dim_store USING (store_id)
GROUP BY ALL
