SELECT key_column, scope, year_no, category_name,
       sum(line_amount) AS sum_amount, count(*) AS cnt_rows, sum(quantity_sold)::BIGINT AS sum_qty
FROM fact_sales
JOIN dim_calendar USING (calendar_id)
JOIN dim_product USING (product_id),
     (VALUES ('calendar_id'), ('product_id'), ('store_id')) AS copies(key_column),
     (VALUES ('all'), ('lookup')) AS scopes(scope)
WHERE scope = 'all'
   OR key_column = 'calendar_id' AND full_date >= '2019-03-01' AND full_date < '2019-05-01'
   OR key_column = 'product_id' AND product_id IN (1, 2, 3)
   OR key_column = 'store_id' AND store_id IN (1, 2, 3)
GROUP BY ALL
