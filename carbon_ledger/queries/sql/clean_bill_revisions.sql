-- Each bill revision once, cleaned like the bill.
SELECT DISTINCT revision_id, change_type, revised_at, received_at,
       regexp_replace(coalesce(COLUMNS(['provider', 'sku', 'product_category', 'usage_category']), ''),
                      '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g'),
       CASE WHEN NOT isnan(emissions_kg) THEN emissions_kg END AS emissions_kg
FROM bill_revisions
