-- Each region's ten keys with the most kg above the portfolio rate.
-- uses: allocations
WITH per_line AS (
    SELECT region_name, provider, sku, usage_row, input_share, sum(kg) AS kg FROM allocations GROUP BY ALL
), per_key AS (
    SELECT region_name, provider, sku, sum(input_share) AS used_share, sum(kg) AS allocated_kg,
           allocated_kg - used_share * (SELECT sum(kg) / sum(input_share) FROM per_line) AS excess_kg
    FROM per_line
    GROUP BY region_name, provider, sku
)
SELECT region_name,
       row_number() OVER (PARTITION BY region_name ORDER BY excess_kg DESC, provider, sku)::INTEGER AS position,
       * EXCLUDE (region_name)
FROM per_key
QUALIFY position <= 10
