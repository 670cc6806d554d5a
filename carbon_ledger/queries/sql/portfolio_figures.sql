-- The totals and project counts that the summaries share, in one row.
-- uses: clean_bill, clean_usage, allocations, unallocated_overhead
SELECT (SELECT coalesce(sum(emissions_kg), 0) FROM clean_bill) AS billed_kg,
       (SELECT coalesce(sum(abs(emissions_kg)), 0) FROM clean_bill) AS absolute_kg,
       (SELECT coalesce(sum(kg), 0) FROM allocations) AS allocated_kg,
       (SELECT coalesce(sum(emissions_kg), 0) FROM unallocated_overhead) AS overhead_kg,
       (SELECT count(DISTINCT project_id) FROM clean_usage) AS all_projects,
       (SELECT round(1.2 * count(DISTINCT project_id))::BIGINT FROM clean_usage) AS grown_projects,
       (SELECT count(DISTINCT project_id) FROM clean_usage WHERE input_share > 0) AS active_projects,
       (SELECT count(DISTINCT project_id) FROM allocations) AS allocated_projects
