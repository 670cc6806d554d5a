-- Every key with what each side has on it.
-- uses: clean_bill, key_weights
SELECT provider, sku,
       CASE WHEN w.usage_lines IS NULL THEN 'bill_only' WHEN b.lines IS NULL THEN 'usage_only'
            ELSE 'both' END AS presence,
       coalesce(b.lines, 0) AS bill_lines, coalesce(w.usage_lines, 0) AS usage_lines,
       coalesce(b.kg, 0) AS billed_kg, coalesce(w.total_project_share_for_sku, 0) AS total_share,
       presence = 'both' AND total_share > 0 AS matched
FROM (SELECT provider, sku, count(*) AS lines, sum(emissions_kg) AS kg FROM clean_bill GROUP BY ALL) b
FULL JOIN key_weights w USING (provider, sku)
