-- The keys with at least 0.5% of the usage lines.
-- uses: key_weights
SELECT provider, sku, usage_lines AS approx_lines, sum(usage_lines) OVER ()::BIGINT AS total_lines
FROM key_weights
QUALIFY 200 * approx_lines >= total_lines
