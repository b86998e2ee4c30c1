SELECT grain,
       if('year_no' IN grain, year_no, NULL) AS year_no,
       if('quarter_no' IN grain, quarter_no, NULL) AS quarter_no,
       if('month_no' IN grain, month_no, NULL) AS month_no,
       if('category_name' IN grain, category_name, NULL) AS category_name,
       if('region_name' IN grain, region_name, NULL) AS region_name,
       if('country_name' IN grain, country_name, NULL) AS country_name,
       source,
       sum(line_amount) AS total_amount, count(*) AS cnt_rows, sum(quantity_sold)::BIGINT AS sum_qty
FROM fact_sales
JOIN dim_calendar USING (calendar_id)
JOIN dim_product USING (product_id)
JOIN dim_store USING (store_id),
     (VALUES ('year_no,category_name', 'year_category'),
             ('year_no', 'year_category'),
             ('month_no,region_name', 'region_month'),
             ('category_name,region_name', 'facts'),
             ('quarter_no,country_name', 'facts')) AS requests(grain, source)
GROUP BY ALL
