-- The audit record, put together from five one-row parts.
-- uses: clean_bill, clean_usage, ambiguous_bill_keys, bridge_key_overlap, whitespace_near_duplicates
SELECT *
FROM (
    SELECT count(*) AS bill_rows, count(DISTINCT sku) AS bill_unique_sku_descriptions,
           count(DISTINCT (provider, sku)) AS bill_unique_provider_sku,
           count(DISTINCT (provider, sku, product_category)) AS bill_unique_provider_sku_product,
           count(DISTINCT (provider, sku, product_category, usage_category)) AS bill_unique_full_grain
    FROM clean_bill
) POSITIONAL JOIN (
    SELECT count(*) AS duplicate_provider_sku_groups,
           count(*) FILTER (product_categories > 1) AS provider_sku_multi_product_category_groups,
           count(*) FILTER (usage_categories > 1) AS provider_sku_multi_usage_category_groups
    FROM ambiguous_bill_keys
) POSITIONAL JOIN (
    SELECT count(*) FILTER (emissions_kg = 0) AS bill_zero_emission_rows,
           count(*) FILTER (emissions_kg <= 1e-6) AS bill_micro_rows_leq_1e_6,
           coalesce(sum(emissions_kg), 0) AS bill_total_kg
    FROM clean_bill
) POSITIONAL JOIN (
    SELECT count(*) AS project_rows, count(DISTINCT project_id) AS project_unique_projects,
           count(DISTINCT project_id) FILTER (input_share > 0) AS project_active_projects_positive_share,
           count(DISTINCT region_name) AS project_unique_regions,
           count(*) FILTER (input_share > 0) AS project_positive_rows,
           coalesce(sum(input_share), 0) AS project_share_total,
           (SELECT coalesce(max(n), 0) FROM (SELECT count(DISTINCT region_name) n FROM clean_usage GROUP BY project_id))
               AS max_regions_per_project
    FROM clean_usage
) POSITIONAL JOIN (
    SELECT count(*) FILTER (presence = 'both') AS exact_overlap_provider_sku,
           count(*) FILTER (presence = 'bill_only') AS bill_only_provider_sku,
           count(*) FILTER (presence = 'usage_only') AS project_only_provider_sku,
           coalesce(sum(total_share) FILTER (presence = 'usage_only'), 0) AS project_only_share_total,
           (SELECT coalesce(sum(bill_lines - 1), 0)::BIGINT FROM whitespace_near_duplicates)
               AS whitespace_only_near_duplicate_full_grain_groups
    FROM bridge_key_overlap
)
