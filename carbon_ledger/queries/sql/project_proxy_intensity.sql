-- Each project's coverage and intensity, and that intensity against its region's.
-- uses: clean_usage, matched_usage, project_emissions
SELECT *, matched_input_share / nullif(total_input_share, 0) AS coverage,
       allocated_kg / nullif(matched_input_share, 0) AS intensity,
       intensity / nullif(sum(allocated_kg) OVER own / nullif(sum(matched_input_share) OVER own, 0), 0)
           AS index_vs_region
FROM (
    SELECT project_id, region_name, coalesce(sum(input_share), 0) AS total_input_share,
           coalesce(sum(input_share) FILTER (usage_row IN (SELECT usage_row FROM matched_usage)), 0)
               AS matched_input_share,
           coalesce(any_value(exact_allocated_emissions_kgco2), 0) AS allocated_kg
    FROM clean_usage
    LEFT JOIN project_emissions USING (project_id, region_name)
    GROUP BY project_id, region_name
)
WINDOW own AS (PARTITION BY region_name)
