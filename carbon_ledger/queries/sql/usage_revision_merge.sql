-- The usage after the last revision of each key and project.
-- uses: clean_usage, clean_usage_revisions
SELECT 'source' AS origin, usage_row AS origin_id, provider, sku, project_id, region_name, input_share
FROM clean_usage
ANTI JOIN clean_usage_revisions USING (provider, sku, project_id)
UNION ALL
SELECT 'revision', revision_id, provider, sku, project_id, region_name, input_share
FROM clean_usage_revisions
WINDOW address AS (PARTITION BY provider, sku, project_id ORDER BY revised_at DESC, revision_id DESC)
QUALIFY row_number() OVER address = 1 AND change_type != 'delete'
