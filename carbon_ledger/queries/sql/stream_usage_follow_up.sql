-- The usage corrections within 72 hours after each bill correction.
-- uses: clean_bill_revisions, clean_usage_revisions
SELECT b.revision_id, b.provider, b.sku, b.revised_at, count(u.revision_id) AS follow_ups,
       min(u.revised_at) AS first_follow_up_at
FROM clean_bill_revisions b
LEFT JOIN clean_usage_revisions u
  ON u.provider = b.provider AND u.sku = b.sku AND u.change_type != 'delete'
 AND epoch_us(u.revised_at) - epoch_us(b.revised_at) BETWEEN 0 AND 72 * 3600e6
WHERE b.change_type != 'delete'
GROUP BY ALL
