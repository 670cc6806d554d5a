-- Each category's part of the whole bill.
-- uses: category_coverage, portfolio_figures
SELECT dimension, category, billed_emissions_kgco2,
       billed_emissions_kgco2 / (SELECT nullif(billed_kg, 0) FROM portfolio_figures) AS share_of_total
FROM category_coverage
