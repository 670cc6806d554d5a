-- Each project's kg before and after all corrections.
-- uses: allocations, revised_allocations
SELECT project_id, before_kg, after_kg,
       CASE WHEN before_kg IS NULL THEN 'new'
            WHEN after_kg IS NULL THEN 'dropped'
            WHEN abs(after_kg - before_kg) > 1e-6 THEN 'changed'
            ELSE 'same' END AS status
FROM (SELECT project_id, sum(kg) AS before_kg FROM allocations GROUP BY ALL)
FULL JOIN (SELECT project_id, sum(kg) AS after_kg FROM revised_allocations GROUP BY ALL) USING (project_id)
