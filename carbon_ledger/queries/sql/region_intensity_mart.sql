-- The warehouse's shares, coverage and intensity per region. The null region is attributed nothing.
-- uses: stage_usage, staged_coverage, allocation_facts
SELECT region_name, sum(input_share) AS total_input_share,
       coalesce(sum(input_share) FILTER (is_matched AND region_name IS NOT NULL), 0) AS matched_input_share,
       sum(kg) FILTER (region_name IS NOT NULL) AS exact_allocated_emissions_kgco2,
       matched_input_share / nullif(total_input_share, 0) AS exact_input_coverage,
       exact_allocated_emissions_kgco2 / nullif(matched_input_share, 0) AS proxy_intensity_kg_per_input_share
FROM stage_usage
LEFT JOIN (SELECT DISTINCT provider, sku, is_matched FROM staged_coverage) USING (provider, sku)
LEFT JOIN (SELECT usage_row, sum(allocated_emissions_kgco2) AS kg FROM allocation_facts GROUP BY ALL) USING (usage_row)
GROUP BY region_name
