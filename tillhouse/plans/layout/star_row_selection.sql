SELECT selection, f.*
FROM fact_sales f
LEFT JOIN dim_calendar c ON c.calendar_id = f.calendar_id
LEFT JOIN dim_product p ON p.product_id = f.product_id
LEFT JOIN dim_store s ON s.store_id = f.store_id,
     (VALUES ('products'), ('stores'), ('all_of'), ('any_of')) AS selections(selection)
WHERE CASE selection
    WHEN 'products' THEN f.product_id IN (1, 2)
    WHEN 'stores' THEN f.store_id IN (1, 2, 3)
    WHEN 'all_of' THEN c.full_date >= DATE '2019-03-01' AND c.full_date < DATE '2019-05-01'
                       AND p.category_name = 'Pantry' AND s.country_name = 'Ostrevane'
    WHEN 'any_of' THEN p.category_name = 'Garden' OR f.store_id IN (1, 2, 3)
END
