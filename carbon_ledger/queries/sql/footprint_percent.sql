-- The categories of each dimension by size, with their percentage of the bill.
-- uses: category_mix
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY billed_emissions_kgco2 DESC, category) AS position,
       category AS label, share_of_total * 100 AS percent
FROM category_mix
