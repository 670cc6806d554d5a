-- Each usage revision once, cleaned like the usage.
SELECT DISTINCT revision_id, change_type, revised_at, received_at,
       regexp_replace(coalesce(COLUMNS(['provider', 'sku', 'project_id', 'region_name']), ''),
                      '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g'),
       CASE WHEN NOT isnan(input_share) THEN input_share END AS input_share
FROM usage_revisions
