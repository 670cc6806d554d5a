-- The billed keys with a positive weight.
-- uses: bill_match_coverage
SELECT DISTINCT provider, sku FROM bill_match_coverage WHERE exact_match_available
