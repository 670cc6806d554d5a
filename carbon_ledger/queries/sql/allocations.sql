-- The rows of the ledger that allocate, with their amount as kg, 0 if missing.
-- uses: allocation_ledger
SELECT *, coalesce(allocated_emissions_kgco2, 0) AS kg FROM allocation_ledger WHERE matched_project_row
