-- Each project's share, first region and whether it has an allocation.
-- uses: clean_usage, allocations
SELECT project_id, coalesce(sum(input_share), 0) AS total_input_share,
       project_id IN (SELECT project_id FROM allocations) AS has_exact_allocation,
       arg_min(region_name, usage_row) AS region_name
FROM clean_usage
GROUP BY project_id
