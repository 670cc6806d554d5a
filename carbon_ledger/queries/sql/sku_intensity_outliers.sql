-- The matched keys whose log kg per share is more than 3.5 robust deviations from their provider's median.
-- uses: bridge_key_overlap
WITH centred AS (
    SELECT provider, sku, billed_kg, billed_kg / total_share AS kg_per_share,
           ln(kg_per_share) - median(ln(kg_per_share)) OVER (PARTITION BY provider) AS distance
    FROM bridge_key_overlap
    WHERE matched AND billed_kg > 1e-6
)
SELECT provider, sku, billed_kg, kg_per_share, distance / (1.4826 * deviation) AS score
FROM (SELECT *, median(abs(distance)) OVER (PARTITION BY provider) AS deviation FROM centred)
WHERE deviation >= 1e-9 AND abs(score) > 3.5
