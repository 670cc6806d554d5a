-- The bars of the six charts.
-- uses: footprint_percent, project_funnel, top_project_report, region_ranking_report, growth_report
SELECT replace(dimension, 'category', 'footprint') AS report, position, label, percent AS value, NULL::VARCHAR AS band
FROM footprint_percent
UNION ALL SELECT 'funnel', position, label, projects, NULL FROM project_funnel
UNION ALL SELECT 'top_projects', position, label, tonnes, NULL FROM top_project_report
UNION ALL SELECT 'region_ranking', position, label, proxy_index_vs_material_avg, band FROM region_ranking_report
UNION ALL SELECT 'growth', position, label, tonnes, NULL FROM growth_report
