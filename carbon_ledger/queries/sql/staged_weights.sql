-- The weight of each used key in the warehouse: null if it has no share.
-- uses: stage_usage
SELECT provider, sku, sum(input_share) AS weight FROM stage_usage GROUP BY ALL
