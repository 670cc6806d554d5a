-- The unmatched billed keys by size, with running shares.
-- uses: bridge_key_overlap
SELECT provider, sku, if(usage_lines = 0, 'no_usage', 'no_positive_weight') AS reason, billed_kg AS overhead_kg,
       row_number() OVER so_far AS rank,
       sum(billed_kg) OVER so_far / nullif(sum(billed_kg) OVER (), 0) AS cumulative_share,
       (sum(billed_kg) OVER so_far + (SELECT coalesce(sum(billed_kg), 0) FROM bridge_key_overlap WHERE matched))
           / (SELECT nullif(sum(billed_kg), 0) FROM bridge_key_overlap) AS coverage_if_mapped
FROM bridge_key_overlap
WHERE bill_lines > 0 AND NOT matched
WINDOW so_far AS (ORDER BY billed_kg DESC, provider, sku ROWS UNBOUNDED PRECEDING)
