-- The usage on each billed key.
-- uses: bridge_key_overlap, clean_usage
SELECT provider, sku, billed_kg, total_share, usage_lines, coalesce(projects, 0) AS active_projects, matched
FROM bridge_key_overlap
LEFT JOIN (
    SELECT provider, sku, count(DISTINCT project_id) AS projects FROM clean_usage WHERE input_share > 0 GROUP BY ALL
)
    USING (provider, sku)
WHERE bill_lines > 0
