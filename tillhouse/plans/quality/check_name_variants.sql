WITH names AS (
    SELECT column_name, name FROM dim_product
    UNPIVOT (name FOR column_name IN (category_name, subcategory_name, brand_name))
    UNION ALL
    SELECT column_name, name FROM dim_store
    UNPIVOT (name FOR column_name IN (country_name, region_name, city_name, store_name))
),
spellings AS (
    SELECT *, count(*) AS member_count,
           upper(trim(regexp_replace(name, '[\s\p{Z}]+', ' ', 'g'))) AS plain
    FROM names
    GROUP BY ALL
)
SELECT column_name, name, member_count,
       first(name) OVER (PARTITION BY column_name, plain ORDER BY member_count DESC, name)
           AS usual_name
FROM spellings
QUALIFY name <> usual_name
