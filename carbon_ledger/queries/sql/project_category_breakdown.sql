-- Each project's kg by both categories.
-- uses: allocations
SELECT project_id, product_category, usage_category, sum(kg) AS allocated_kg,
       sum(kg) / nullif(sum(sum(kg)) OVER (PARTITION BY project_id), 0) AS share_of_project
FROM allocations
GROUP BY project_id, product_category, usage_category
