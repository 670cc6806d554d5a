-- Every failing raw line with each of its reasons.
-- uses: stage_bill, stage_usage
SELECT *
FROM (
    SELECT 'bill_skus' AS source_table, bill_row AS source_row, unnest([
        CASE WHEN bill_key_full_grain IS NULL THEN 'null_grain' WHEN copies > 1 THEN 'repeated_grain' END,
        CASE WHEN emissions_kg IS NULL THEN 'null_amount' WHEN emissions_kg < 0 THEN 'negative_amount' END
    ]) AS reason
    FROM (SELECT *, count(*) OVER (PARTITION BY provider, sku, product_category, usage_category) copies FROM stage_bill)
    UNION ALL
    SELECT 'project_sku_usage', usage_row, unnest([
        CASE WHEN project_key_provider_sku IS NULL THEN 'null_key' END,
        CASE WHEN project_id IS NULL THEN 'null_project' END,
        CASE WHEN region_name IS NULL THEN 'null_region' END,
        CASE WHEN input_share IS NULL THEN 'null_share' WHEN input_share < 0 THEN 'negative_share' END
    ])
    FROM stage_usage
)
WHERE reason IS NOT NULL
