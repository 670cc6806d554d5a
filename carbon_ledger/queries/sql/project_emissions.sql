-- The allocations of each project and region.
-- uses: allocations
SELECT project_id, region_name, sum(kg) AS exact_allocated_emissions_kgco2, sum(input_share) AS matched_input_share
FROM allocations
GROUP BY ALL
