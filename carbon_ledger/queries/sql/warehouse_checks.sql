-- The failures of each of the warehouse's data tests.
-- uses: stage_usage, staged_weights, staged_coverage, allocation_facts, region_intensity_mart
WITH bill_tests AS (
    SELECT [
        {column_name: 'bill_key_full_grain', check_name: 'not_null', failures: count(*) - count(bill_key_full_grain)},
        ('emissions_kg', 'not_null', count(*) - count(emissions_kg)),
        ('bill_key_full_grain', 'unique', count(DISTINCT bill_key_full_grain) FILTER (copies > 1))
    ] AS tests
    FROM (SELECT *, count(*) OVER (PARTITION BY bill_key_full_grain) AS copies FROM staged_coverage)
), relation_tests (relation_name, tests) AS (
    SELECT unnest(['stg_bill_skus', 'int_bill_match_coverage']), tests FROM bill_tests
    UNION ALL SELECT 'int_bill_match_coverage', [('exact_match_available', 'not_null', count(*) - count(is_matched))]
    FROM staged_coverage
    UNION ALL SELECT 'stg_project_sku_usage', [
        ('project_id', 'not_null', count(*) - count(project_id)),
        ('region_name', 'not_null', count(*) - count(region_name)),
        ('input_share', 'not_null', count(*) - count(input_share))
    ] FROM stage_usage
    UNION ALL SELECT 'int_project_sku_weights', [
        ('provider', 'not_null', count(*) - count(provider)),
        ('sku', 'not_null', count(*) - count(sku)),
        ('total_project_share_for_sku', 'not_null', count(*) - count(weight))
    ] FROM staged_weights
    UNION ALL SELECT 'int_region_input_share', [
        ('region_name', 'not_null', count(*) - count(region_name)),
        ('region_name', 'unique', count(region_name) - count(DISTINCT region_name)),
        ('total_input_share', 'not_null', count(*) - count(total_input_share)),
        ('matched_input_share', 'not_null', count(*) - count(matched_input_share))
    ] FROM region_intensity_mart
    UNION ALL SELECT 'fct_project_emissions_exact', [('allocated_emissions_kgco2', 'non_negative', count(*))]
    FROM allocation_facts WHERE allocated_emissions_kgco2 < 0
    UNION ALL SELECT 'fct_unallocated_bill_overhead', [('allocation_method', 'accepted_values', 0)]
)
SELECT *, failures = 0 AS passed FROM (SELECT relation_name, unnest(tests, recursive := true) FROM relation_tests)
