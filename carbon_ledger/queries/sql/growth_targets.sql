-- Today, 20% more projects at today's intensity, and 20% more projects at today's emissions.
-- uses: portfolio_figures
SELECT unnest([
    {scenario: 'current_baseline', projects: all_projects, total_emissions_kgco2: billed_kg,
     intensity_kg_per_project: billed_kg / nullif(all_projects, 0)},
    ('business_as_usual_plus_20pct_projects', grown_projects, grown_projects * billed_kg / nullif(all_projects, 0),
     billed_kg / nullif(all_projects, 0)),
    ('flat_absolute_emissions_target', grown_projects, billed_kg, billed_kg / nullif(grown_projects, 0))
], recursive := true)
FROM portfolio_figures
