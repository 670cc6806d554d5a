-- Each bill line with each lever of the catalog that applies to it.
-- uses: bill_match_coverage
SELECT lever, reduction_rate, bill_row, emissions_kg, exact_match_available
FROM bill_match_coverage
JOIN lever_rules
  ON CASE WHEN match_kind = 'regex' THEN regexp_matches(sku, match_text, 'i')
          ELSE contains(lower(sku), lower(match_text)) END
