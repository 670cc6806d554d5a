-- The summed share and the lines of each used key.
-- uses: clean_usage
SELECT provider, sku, coalesce(sum(input_share), 0) AS total_project_share_for_sku, count(*) AS usage_lines
FROM clean_usage
GROUP BY ALL
