-- The bill after the last revision of each full grain.
-- uses: clean_bill, clean_bill_revisions
SELECT 'source' AS origin, bill_row AS origin_id, provider, sku, product_category, usage_category, emissions_kg
FROM clean_bill
ANTI JOIN clean_bill_revisions USING (provider, sku, product_category, usage_category)
UNION ALL
SELECT 'revision', revision_id, provider, sku, product_category, usage_category, emissions_kg
FROM clean_bill_revisions
WINDOW grain AS (
    PARTITION BY provider, sku, product_category, usage_category ORDER BY revised_at DESC, revision_id DESC
)
QUALIFY row_number() OVER grain = 1 AND change_type != 'delete'
