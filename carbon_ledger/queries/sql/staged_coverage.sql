-- Each staged bill line with its key's weight. A null provider or SKU joins nothing.
-- uses: stage_bill, staged_weights
SELECT *, coalesce(weight > 0, false) AS is_matched FROM stage_bill LEFT JOIN staged_weights USING (provider, sku)
