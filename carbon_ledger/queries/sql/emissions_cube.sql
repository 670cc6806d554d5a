-- The allocations by every subset of four dimensions.
-- uses: allocations
SELECT grouping(provider, region_name, product_category, usage_category)::INTEGER AS rollup_level,
       provider, region_name, product_category, usage_category,
       sum(kg) AS allocated_kg, count(*) AS allocations, count(DISTINCT project_id) AS projects
FROM allocations
GROUP BY CUBE (provider, region_name, product_category, usage_category)
HAVING count(*) > 0
