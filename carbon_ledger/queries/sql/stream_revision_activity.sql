-- Corrections by feed, provider and UTC day.
-- uses: clean_bill_revisions, clean_usage_revisions
SELECT feed, provider, make_timestamp(epoch_us(revised_at))::DATE AS revised_day, count(*) AS revisions,
       count(*) FILTER (change_type = 'delete') AS deletes,
       count(*) FILTER (epoch_us(received_at) - epoch_us(revised_at) > 24 * 3600e6) AS late_revisions,
       floor(max(epoch_us(received_at) - epoch_us(revised_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM (
    SELECT 'bill' AS feed, * FROM clean_bill_revisions
    UNION ALL BY NAME
    SELECT 'usage' AS feed, * FROM clean_usage_revisions
)
GROUP BY ALL
