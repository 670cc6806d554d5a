-- Billed and matched kg of each usage category and product category.
-- uses: bill_match_coverage
SELECT dimension, category, coalesce(sum(emissions_kg), 0) AS billed_emissions_kgco2,
       coalesce(sum(emissions_kg) FILTER (exact_match_available), 0) AS exact_matched_emissions_kgco2,
       exact_matched_emissions_kgco2 / nullif(billed_emissions_kgco2, 0) AS matched_share
FROM bill_match_coverage UNPIVOT (category FOR dimension IN (usage_category, product_category))
GROUP BY dimension, category
