-- Every version of each full grain with its period of validity.
-- uses: clean_bill, clean_bill_revisions
WITH grain_events AS (
    SELECT provider, sku, product_category, usage_category, 'source' AS change_type, sum(emissions_kg) AS emissions_kg
    FROM clean_bill
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT * FROM clean_bill_revisions
    QUALIFY revision_id = max(revision_id)
        OVER (PARTITION BY provider, sku, product_category, usage_category, revised_at)
)
SELECT provider, sku, product_category, usage_category,
       count(*) FILTER (change_type != 'delete') OVER grain AS version_no,
       revision_id, emissions_kg, revised_at AS valid_from, lead(revised_at) OVER grain AS valid_to
FROM grain_events
WINDOW grain AS (PARTITION BY provider, sku, product_category, usage_category ORDER BY revised_at NULLS FIRST)
QUALIFY change_type != 'delete'
