-- Allocations and overhead lines by method, region and usage category.
-- uses: allocations, unallocated_overhead
SELECT allocation_method, region_name, usage_category, count(*) AS entries, sum(kg) AS total_kg
FROM allocations
GROUP BY ALL
UNION ALL
SELECT allocation_method, '', usage_category, count(*), coalesce(sum(emissions_kg), 0)
FROM unallocated_overhead
GROUP BY ALL
