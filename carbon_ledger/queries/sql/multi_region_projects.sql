-- The regions of the projects that have several.
-- uses: clean_usage
SELECT project_id, region_name, count(*) OVER own AS regions, count(*) AS usage_lines,
       coalesce(sum(input_share), 0) AS total_share, min(usage_row) = min(min(usage_row)) OVER own AS is_first
FROM clean_usage
GROUP BY project_id, region_name
WINDOW own AS (PARTITION BY project_id)
QUALIFY regions > 1
