-- The full grains that several lines share once white space is collapsed.
-- uses: clean_bill
SELECT provider, sku, product_category, usage_category, count(*) AS bill_lines, count(DISTINCT spelling) AS spellings,
       min(bill_row) AS first_bill_row, coalesce(sum(emissions_kg), 0) AS billed_kg
FROM (
    SELECT bill_row, emissions_kg, [provider, sku, product_category, usage_category] AS spelling,
           regexp_replace(COLUMNS(['provider', 'sku', 'product_category', 'usage_category']),
                          '[\s\p{Z}\x0b\x1c-\x1f\x{85}]+', ' ', 'g')
    FROM clean_bill
)
GROUP BY ALL
HAVING count(*) > 1
