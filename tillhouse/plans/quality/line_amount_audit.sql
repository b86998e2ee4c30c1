SELECT sale_id, store_id, line_amount,
       round(quantity_sold::DECIMAL(38, 0) * unit_price * (100 - discount_pct) * 0.01, 2)
           AS expected_amount,
       line_amount - expected_amount AS difference
FROM fact_sales
WHERE expected_amount IS NOT NULL AND line_amount IS DISTINCT FROM expected_amount
