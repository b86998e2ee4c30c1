SELECT i AS store_id, 'Store_' || i AS store_name,
       'City_' || (i % 6) AS city_name, 'Region_' || (i % 4) AS region_name,
       ['LV', 'LT'][i % 2 + 1] AS country_name,
       ['Hyper', 'Mini', 'Standard'][i % 3 + 1] AS store_type
FROM (SELECT row_number() OVER () AS i FROM dim_store)
