-- Each provider's bill as it stood at the end of every day on which a version of any line began or ended.
-- uses: bill_revision_history
WITH versions AS (
    SELECT provider, coalesce(emissions_kg, 0) AS kg,
           make_timestamp(epoch_us(valid_from))::DATE AS opened, make_timestamp(epoch_us(valid_to))::DATE AS closed
    FROM bill_revision_history
), days AS (
    SELECT DISTINCT unnest([opened, closed]) AS day FROM versions
)
SELECT provider, day,
       count(*) FILTER (opened = day) AS versions_opened, count(*) FILTER (closed = day) AS versions_closed,
       sum(if(opened = day, kg, 0) - if(closed = day, kg, 0)) AS change_kg,
       sum(if(opened > day OR closed <= day, 0, kg)) AS billed_kg
FROM days, versions
WHERE day IS NOT NULL
GROUP BY ALL
