-- The sizes and totals of the allocation, and whether they add up.
-- uses: bill_match_coverage, allocation_ledger, unallocated_overhead, project_emissions, portfolio_figures
SELECT (SELECT count(*) FROM bill_match_coverage) AS bill_lines,
       (SELECT count(*) FROM bill_match_coverage WHERE exact_match_available) AS matched_lines,
       (SELECT count(*) FROM unallocated_overhead) AS overhead_lines,
       (SELECT count(*) FROM allocation_ledger) AS ledger_rows,
       (SELECT count(*) FROM project_emissions) AS project_rows,
       billed_kg, allocated_kg, overhead_kg,
       abs(allocated_kg + overhead_kg - billed_kg) <= 1e-9 * greatest(1, absolute_kg) AS reconciled
FROM portfolio_figures
