-- The allocations after all corrections.
-- uses: bill_revision_merge, usage_revision_merge
SELECT project_id, provider, sku, coalesce(emissions_kg * input_share / weight, 0) AS kg
FROM bill_revision_merge
JOIN (SELECT *, sum(input_share) OVER (PARTITION BY provider, sku) AS weight FROM usage_revision_merge)
    USING (provider, sku)
WHERE weight > 0 AND input_share > 0
