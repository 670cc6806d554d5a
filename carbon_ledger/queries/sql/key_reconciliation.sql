-- Billed against allocated and overhead kg for each billed key.
-- uses: bill_match_coverage, allocations, clean_usage
SELECT provider, sku, billed_kg, coalesce(kg, 0) AS allocated_kg, overhead_kg,
       coalesce(negatives, 0) AS negative_share_lines,
       abs(allocated_kg + overhead_kg - billed_kg) <= 1e-9 * greatest(1, absolute_kg) AS reconciled
FROM (
    SELECT provider, sku, coalesce(sum(emissions_kg), 0) AS billed_kg, sum(abs(emissions_kg)) AS absolute_kg,
           coalesce(sum(emissions_kg) FILTER (NOT exact_match_available), 0) AS overhead_kg
    FROM bill_match_coverage
    GROUP BY ALL
)
LEFT JOIN (SELECT provider, sku, sum(kg) AS kg FROM allocations GROUP BY ALL) USING (provider, sku)
LEFT JOIN (SELECT provider, sku, count(*) AS negatives FROM clean_usage WHERE input_share < 0 GROUP BY ALL)
    USING (provider, sku)
