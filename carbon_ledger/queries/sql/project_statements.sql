-- Each project's five largest keys and the remainder.
-- uses: allocations
SELECT project_id, least(place, 6)::INTEGER AS line_no, if(place <= 5, provider, NULL) AS provider,
       if(place <= 5, sku, NULL) AS sku, count(*) AS sku_count, sum(key_kg) AS allocated_kg
FROM (
    SELECT project_id, provider, sku, sum(kg) AS key_kg,
           row_number() OVER (PARTITION BY project_id ORDER BY sum(kg) DESC, provider, sku) AS place
    FROM allocations
    GROUP BY project_id, provider, sku
)
GROUP BY 1, 2, 3, 4
