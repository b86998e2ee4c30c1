WITH split AS (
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
)
SELECT * FROM parsed
