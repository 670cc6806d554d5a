-- The bill lines under 1,000 evenly spaced points along their grams.
-- uses: clean_bill
WITH weighed AS (
    SELECT bill_row, emissions_kg, floor(emissions_kg * 1000)::HUGEINT AS grams,
           sum(grams) OVER (ORDER BY bill_row) - grams AS start
    FROM clean_bill
    WHERE grams > 0
), points AS (
    SELECT (2 * i + 1) * (SELECT sum(grams) FROM weighed) // 2000 AS point FROM range(1000) AS numbers (i)
)
SELECT bill_row, emissions_kg, count(*) AS hits, hits * (SELECT sum(grams) FROM weighed) / 1e6 AS represented_kg
FROM weighed
JOIN points ON point >= start AND point < start + grams
GROUP BY bill_row, emissions_kg
