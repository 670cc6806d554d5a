-- Each bill line with its key's weight and whether that is positive.
-- uses: clean_bill, key_weights
SELECT b.*, w.total_project_share_for_sku, coalesce(w.total_project_share_for_sku > 0, false) AS exact_match_available
FROM clean_bill b
LEFT JOIN key_weights w USING (provider, sku)
