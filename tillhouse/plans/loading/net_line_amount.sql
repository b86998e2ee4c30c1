WITH valued AS (
    SELECT DISTINCT change_id, sale_id,
           round(quantity_sold::DECIMAL(38, 0) * unit_price * (100 - discount_pct) * 0.01, 2)
               AS amount
    FROM sale_changes
    WHERE change_kind IN ('I', 'U')
)
SELECT change_id, sale_id, try_cast(amount AS DECIMAL(14, 2)) AS line_amount,
       coalesce(abs(amount) >= 1000000000000, false) AS too_large
FROM valued
