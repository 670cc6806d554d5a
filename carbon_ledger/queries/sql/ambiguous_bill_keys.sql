-- The keys with several bill lines.
-- uses: clean_bill
SELECT provider, sku, count(*) AS bill_lines, count(DISTINCT product_category) AS product_categories,
       count(DISTINCT usage_category) AS usage_categories,
       count(*) - count(DISTINCT (product_category, usage_category)) AS surplus_lines,
       coalesce(sum(emissions_kg), 0) AS billed_kg
FROM clean_bill
GROUP BY ALL
HAVING count(*) > 1
