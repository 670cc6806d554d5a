-- The warehouse's totals in one row.
-- uses: staged_coverage, allocation_facts
SELECT billed AS total_billed_emissions_kgco2, allocated AS exact_allocated_emissions_kgco2,
       overhead AS shared_overhead_emissions_kgco2, allocated / nullif(billed, 0) AS exact_allocation_share,
       overhead / nullif(billed, 0) AS shared_overhead_share
FROM (
    SELECT sum(emissions_kg) AS billed, sum(emissions_kg) FILTER (NOT is_matched) AS overhead,
           (SELECT sum(allocated_emissions_kgco2) FROM allocation_facts) AS allocated
    FROM staged_coverage
)
