-- Each active project's kg if overhead were spread within each provider.
-- uses: clean_usage, unallocated_overhead, allocations
WITH spread AS (
    SELECT project_id, overhead_kg * input_share / sum(input_share) OVER (PARTITION BY provider) AS part_kg
    FROM clean_usage
    LEFT JOIN (SELECT provider, sum(emissions_kg) AS overhead_kg FROM unallocated_overhead GROUP BY ALL)
    USING (provider)
    WHERE input_share > 0
)
SELECT project_id, coalesce(sum(kg), 0) AS allocated_kg, coalesce(sum(part_kg), 0) AS spread_kg,
       allocated_kg + spread_kg AS loaded_kg
FROM (FROM spread UNION ALL BY NAME SELECT project_id, kg FROM allocations)
GROUP BY project_id
