-- Each usage category after growth, with and without the standard levers.
-- uses: standard_lever_hits, portfolio_figures
SELECT usage_category, billed_kg, billed_kg * growth AS business_as_usual_kg, left_kg * growth AS after_levers_kg,
       left_kg * growth - billed_kg AS gap_kg
FROM (
    SELECT usage_category, coalesce(sum(emissions_kg), 0) AS billed_kg,
           coalesce(sum(emissions_kg * if(is_transfer, 0.9, 1) * if(is_fleet, 0.85, 1) * if(is_storage, 0.9, 1)), 0)
               AS left_kg,
           (SELECT grown_projects / nullif(all_projects, 0) FROM portfolio_figures) AS growth
    FROM standard_lever_hits
    GROUP BY usage_category
)
