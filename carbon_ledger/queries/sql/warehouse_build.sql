-- The size and control total of each relation of the warehouse.
-- uses: stage_bill, stage_usage, staged_weights, staged_coverage, allocation_facts, region_intensity_mart
SELECT 'stg_bill_skus' AS relation_name, 'view' AS materialized, count(*) AS row_count, sum(emissions_kg) AS total_kg
FROM stage_bill
UNION ALL SELECT 'stg_project_sku_usage', 'view', count(*), NULL FROM stage_usage
UNION ALL SELECT 'int_project_sku_weights', 'view', count(*), NULL FROM staged_weights
UNION ALL SELECT 'int_bill_match_coverage', 'view', count(*), sum(emissions_kg) FROM staged_coverage
UNION ALL SELECT 'int_region_input_share', 'view', count(*), NULL FROM region_intensity_mart
UNION ALL SELECT 'fct_project_emissions_exact', 'table', count(*), sum(allocated_emissions_kgco2) FROM allocation_facts
UNION ALL SELECT 'fct_unallocated_bill_overhead', 'table', count(*), sum(emissions_kg)
          FROM staged_coverage WHERE NOT is_matched
UNION ALL SELECT 'mart_region_proxy_intensity', 'table', count(*), sum(exact_allocated_emissions_kgco2)
          FROM region_intensity_mart
UNION ALL SELECT unnest(['mart_portfolio_summary', 'mart_growth_targets']), 'table', 1, NULL
