WITH winners AS (
    SELECT *
    FROM sale_changes
    WHERE sale_id IS NOT NULL AND change_kind IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT sale_id, change_id, false AS deleted,
       calendar_id, product_id, store_id, quantity_sold, unit_price, discount_pct
FROM winners
WHERE change_kind <> 'D'
UNION ALL BY NAME
SELECT sale_id, change_id, true AS deleted FROM winners WHERE change_kind = 'D'
