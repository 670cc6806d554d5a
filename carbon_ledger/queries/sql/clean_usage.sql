-- Staged usage lines with '' for missing text.
-- uses: stage_usage
SELECT *, concat_ws(' || ', provider, sku) AS project_key_provider_sku
FROM (
    SELECT usage_row, coalesce(provider, '') AS provider, coalesce(sku, '') AS sku,
           coalesce(project_id, '') AS project_id, coalesce(region_name, '') AS region_name, input_share
    FROM stage_usage
)
