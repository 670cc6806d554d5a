-- The warehouse's intensity target in one row.
-- uses: stage_bill, stage_usage
SELECT n AS current_projects, round(1.2 * n)::BIGINT AS next_year_projects, kg AS current_total_emissions_kgco2,
       kg / nullif(n, 0) AS current_intensity_kg_per_project,
       kg / nullif(next_year_projects, 0) AS flat_target_intensity_kg_per_project
FROM (SELECT count(DISTINCT project_id) AS n, (SELECT sum(emissions_kg) FROM stage_bill) AS kg FROM stage_usage)
