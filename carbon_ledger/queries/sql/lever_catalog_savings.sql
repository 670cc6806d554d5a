-- The size of every lever of the catalog.
-- uses: lever_hits
SELECT lever, reduction_rate, count(bill_row) AS bill_lines, coalesce(sum(emissions_kg), 0) AS baseline_kg,
       baseline_kg * reduction_rate AS saving_kg,
       coalesce(sum(emissions_kg) FILTER (exact_match_available), 0) * reduction_rate AS matched_saving_kg
FROM lever_rules
LEFT JOIN lever_hits USING (lever, reduction_rate)
GROUP BY lever, reduction_rate
