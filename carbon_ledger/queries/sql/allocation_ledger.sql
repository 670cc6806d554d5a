-- Every bill line beside every usage line of its key.
-- uses: bill_match_coverage, clean_usage
SELECT bill_row, usage_row, provider, sku, product_category, usage_category, emissions_kg,
       total_project_share_for_sku, exact_match_available, project_id, region_name, input_share,
       exact_match_available AND coalesce(input_share > 0, false) AS matched_project_row,
       if(matched_project_row, emissions_kg * input_share / total_project_share_for_sku, 0)
           AS allocated_emissions_kgco2,
       if(matched_project_row, 'exact_provider_plus_sku', 'shared_overhead') AS allocation_method
FROM bill_match_coverage
LEFT JOIN clean_usage USING (provider, sku)
