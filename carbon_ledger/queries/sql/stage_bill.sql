-- Bill lines with stripped text. Null stays null, and NaN becomes null.
SELECT *,
       provider || ' || ' || sku AS bill_key_provider_sku,
       provider || ' || ' || sku || ' || ' || product_category || ' || ' || usage_category AS bill_key_full_grain
FROM (
    SELECT bill_row,
           regexp_replace(COLUMNS(['provider', 'sku', 'product_category', 'usage_category']),
                          '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g'),
           CASE WHEN NOT isnan(emissions_kg) THEN emissions_kg END AS emissions_kg
    FROM bill_skus
)
