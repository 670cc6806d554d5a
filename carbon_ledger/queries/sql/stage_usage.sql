-- Usage lines with stripped text. Null stays null, and NaN becomes null.
SELECT *, provider || ' || ' || sku AS project_key_provider_sku
FROM (
    SELECT usage_row,
           regexp_replace(COLUMNS(['provider', 'sku', 'project_id', 'region_name']),
                          '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g'),
           CASE WHEN NOT isnan(input_share) THEN input_share END AS input_share
    FROM project_sku_usage
)
