-- The seven headline figures.
-- uses: portfolio_figures
SELECT unnest([
    {metric: 'total_billed_emissions_kgco2', value: billed_kg},
    ('exact_allocated_emissions_kgco2', allocated_kg),
    ('shared_overhead_emissions_kgco2', overhead_kg),
    ('exact_allocation_share', allocated_kg / nullif(billed_kg, 0)),
    ('shared_overhead_share', overhead_kg / nullif(billed_kg, 0)),
    ('projects_total', all_projects),
    ('projects_with_positive_share', active_projects)
], recursive := true)
FROM portfolio_figures
