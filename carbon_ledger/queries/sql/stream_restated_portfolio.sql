-- Each provider's totals after all corrections.
-- uses: bill_revision_merge, usage_revision_merge
SELECT provider, count(*) AS bill_lines, coalesce(sum(emissions_kg), 0) AS billed_kg,
       coalesce(sum(emissions_kg) FILTER (weight > 0), 0) AS matched_kg,
       coalesce(sum(emissions_kg) FILTER (coalesce(weight, 0) <= 0), 0) AS overhead_kg
FROM bill_revision_merge
LEFT JOIN (SELECT provider, sku, sum(input_share) AS weight FROM usage_revision_merge GROUP BY ALL)
USING (provider, sku)
GROUP BY provider
