WITH winners AS (
    SELECT *
    FROM sale_changes
    WHERE sale_id IS NOT NULL AND change_kind IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY changed_at DESC, change_id DESC) = 1
),
valued AS (
    SELECT *, round(quantity_sold::DECIMAL(38, 0) * unit_price * (100 - discount_pct) * 0.01, 2)
               AS amount
    FROM winners
    WHERE change_kind <> 'D'
)
SELECT * FROM fact_sales ANTI JOIN winners USING (sale_id)
UNION ALL
SELECT sale_id, calendar_id, product_id, store_id, quantity_sold, unit_price, discount_pct,
       try_cast(amount AS DECIMAL(14, 2))
FROM valued
