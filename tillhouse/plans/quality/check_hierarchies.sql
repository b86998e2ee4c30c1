WITH links(level, child_name, parent) AS (
    SELECT 'subcategory', subcategory_name, category_name FROM dim_product
    UNION ALL
    SELECT 'city', city_name, region_name FROM dim_store
    UNION ALL
    SELECT 'region', region_name, country_name FROM dim_store
),
counted AS (
    SELECT *, count(*) AS members
    FROM links
    WHERE child_name IS NOT NULL AND parent IS NOT NULL
    GROUP BY ALL
)
SELECT level, child_name, count(*) AS parent_count, sum(members)::BIGINT AS member_count,
       first(parent ORDER BY members DESC, parent) AS main_parent
FROM counted
GROUP BY ALL
HAVING parent_count > 1
