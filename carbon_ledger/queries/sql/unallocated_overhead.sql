-- The bill lines on unmatched keys.
-- uses: bill_match_coverage
SELECT *, 'shared_overhead' AS allocation_method FROM bill_match_coverage WHERE NOT exact_match_available
