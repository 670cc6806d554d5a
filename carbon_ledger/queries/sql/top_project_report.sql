-- The ten largest projects in tonnes.
-- uses: project_hotspots, short_regions
SELECT rank AS position, project_id, region_name, project_id || ' (' || short_name || ')' AS label,
       exact_allocated_emissions_kgco2 / 1000 AS tonnes
FROM project_hotspots
JOIN short_regions USING (region_name)
WHERE rank <= 10
