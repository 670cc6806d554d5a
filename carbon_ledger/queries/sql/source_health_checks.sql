-- The four assumptions of the analysis, from the reconciliation and the audit.
-- uses: reconcile, source_audit
SELECT 'allocation_adds_up' AS check_name, allocated_kg + overhead_kg AS observed, billed_kg AS expected,
       reconciled AS passed
FROM reconcile
UNION ALL SELECT 'shares_sum_to_one', project_share_total, 1, abs(project_share_total - 1) <= 1e-6 FROM source_audit
UNION ALL SELECT 'one_region_per_project', max_regions_per_project, 1, max_regions_per_project <= 1 FROM source_audit
UNION ALL SELECT 'no_repeated_lines', whitespace_only_near_duplicate_full_grain_groups AS repeats, 0, repeats = 0
FROM source_audit
