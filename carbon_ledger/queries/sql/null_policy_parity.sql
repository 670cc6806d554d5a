-- The keys whose matched lines or pairs differ between the analysis and the warehouse.
-- uses: allocations, allocation_facts, clean_bill
SELECT provider, sku, count(a.pairs) AS analysis_matched_lines, count(w.pairs) AS warehouse_matched_lines,
       coalesce(sum(a.pairs), 0)::BIGINT AS analysis_pairs, coalesce(sum(w.pairs), 0)::BIGINT AS warehouse_pairs,
       coalesce(sum(emissions_kg) FILTER (a.pairs > 0), 0) AS analysis_matched_kg,
       coalesce(sum(emissions_kg) FILTER (w.pairs > 0), 0) AS warehouse_matched_kg
FROM clean_bill
LEFT JOIN (SELECT bill_row, count(*) AS pairs FROM allocations GROUP BY ALL) a USING (bill_row)
LEFT JOIN (SELECT bill_row, count(*) AS pairs FROM allocation_facts GROUP BY ALL) w USING (bill_row)
GROUP BY provider, sku
HAVING analysis_matched_lines != warehouse_matched_lines OR analysis_pairs != warehouse_pairs
