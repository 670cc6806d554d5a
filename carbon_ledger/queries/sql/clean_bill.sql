-- Staged bill lines with '' for missing text.
-- uses: stage_bill
SELECT *,
       concat_ws(' || ', provider, sku) AS bill_key_provider_sku,
       concat_ws(' || ', provider, sku, product_category, usage_category) AS bill_key_full_grain
FROM (
    SELECT bill_row, coalesce(provider, '') AS provider, coalesce(sku, '') AS sku,
           coalesce(product_category, '') AS product_category, coalesce(usage_category, '') AS usage_category,
           emissions_kg
    FROM stage_bill
)
