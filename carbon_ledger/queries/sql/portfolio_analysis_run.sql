-- The size and control total of each published output. There are none unless the bill reconciles.
-- uses: exact_allocation_run, portfolio_figures, category_mix, region_proxy_intensity
SELECT unnest(names) AS output_name, file_format, row_count, total_kg
FROM (
    SELECT ['usage_mix', 'usage_coverage'], 'csv', count(*), coalesce(sum(billed_emissions_kgco2), 0)
    FROM category_mix WHERE dimension = 'usage_category'
    UNION ALL
    SELECT ['product_mix', 'product_coverage'], 'csv', count(*), coalesce(sum(billed_emissions_kgco2), 0)
    FROM category_mix WHERE dimension = 'product_category'
    UNION ALL
    SELECT ['region_proxy_intensity'], 'csv', count(*), coalesce(sum(exact_allocated_emissions_kgco2), 0)
    FROM region_proxy_intensity
    UNION ALL
    SELECT ['project_hotspots', 'project_emissions_exact'], 'csv', project_rows, allocated_kg FROM exact_allocation_run
    UNION ALL SELECT ['unallocated_bill_overhead'], 'csv', overhead_lines, overhead_kg FROM exact_allocation_run
    UNION ALL SELECT ['project_match_flag'], 'csv', all_projects, NULL FROM portfolio_figures
    UNION ALL SELECT ['portfolio_summary'], 'csv', 7, NULL
    UNION ALL SELECT ['growth_targets', 'reduction_levers'], 'csv', 3, NULL
    UNION ALL SELECT ['source_audit', 'calculation_summary', 'source_notes'], 'json', 1, NULL
) AS outputs (names, file_format, row_count, total_kg)
WHERE (SELECT reconciled FROM exact_allocation_run)
