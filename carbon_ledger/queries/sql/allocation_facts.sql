-- The allocations of the warehouse.
-- uses: staged_coverage, stage_usage
SELECT bill_row, usage_row, provider, sku, product_category, usage_category, project_id, region_name, input_share,
       weight AS total_project_share_for_sku, emissions_kg * input_share / weight AS allocated_emissions_kgco2,
       'exact_provider_plus_sku' AS allocation_method
FROM staged_coverage
JOIN stage_usage USING (provider, sku)
WHERE is_matched AND input_share > 0
