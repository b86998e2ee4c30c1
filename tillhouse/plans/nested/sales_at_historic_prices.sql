WITH store_rows AS (SELECT unnest(stores) AS store FROM region_objects),
points AS (
    SELECT line.prod.product_id, line.sale_date AS price_date,
           max(line.prod.unit_price) AS historic_price
    FROM (SELECT unnest(store.lines) AS line FROM store_rows)
    WHERE line.prod.unit_price >= 0
    GROUP BY ALL
)
SELECT sale_id, sales.product_id, sale_date, qty, price_date, historic_price,
       unit_price AS list_price,
       coalesce(qty::DECIMAL(38, 0) * coalesce(historic_price, unit_price), 0) AS historic_value,
       coalesce(qty::DECIMAL(38, 0) * unit_price, 0) AS list_value
FROM (SELECT DISTINCT * FROM snow_sale) AS sales
ASOF LEFT JOIN points ON points.product_id = sales.product_id AND price_date <= sale_date
LEFT JOIN snow_product ON snow_product.product_id = sales.product_id
