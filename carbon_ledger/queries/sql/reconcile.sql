-- The three totals and whether they add up.
-- uses: exact_allocation_run
SELECT billed_kg, allocated_kg, overhead_kg, reconciled FROM exact_allocation_run
