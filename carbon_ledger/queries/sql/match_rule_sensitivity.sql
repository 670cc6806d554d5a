-- What the exact rule and three looser ones match.
-- uses: clean_bill, clean_usage
WITH spaced AS (
    SELECT *, [regexp_replace(part, '[\s\p{Z}\x0b\x1c-\x1f\x{85}]+', ' ', 'g') FOR part IN [provider, sku]] AS collapsed
    FROM (FROM clean_bill UNION ALL BY NAME FROM clean_usage)
), keyed AS (
    SELECT *, unnest([
        {match_rule: 'exact', match_key: [provider, sku]},
        ('collapse_space', collapsed),
        ('ignore_case', [lower(part) FOR part IN collapsed]),
        ('sku_only', [sku])
    ], max_depth := 2)
    FROM spaced
), on_matched_keys AS (
    SELECT * FROM keyed
    WINDOW same AS (PARTITION BY match_rule, match_key)
    QUALIFY count(bill_row) OVER same > 0 AND sum(input_share) OVER same > 0
)
SELECT match_rule, count(DISTINCT match_key) AS matched_keys, count(bill_row) AS matched_lines,
       coalesce(sum(emissions_kg), 0) AS matched_kg,
       matched_kg / (SELECT nullif(sum(emissions_kg), 0) FROM clean_bill) AS matched_share,
       count(DISTINCT project_id) FILTER (input_share > 0) AS allocated_projects
FROM (VALUES ('exact'), ('collapse_space'), ('ignore_case'), ('sku_only')) AS rules (match_rule)
LEFT JOIN on_matched_keys USING (match_rule)
GROUP BY match_rule
