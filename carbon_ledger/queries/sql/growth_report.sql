-- The growth scenarios and a stretch goal, in tonnes.
-- uses: portfolio_figures
SELECT unnest([
    {position: 1::BIGINT, label: 'Current', tonnes: billed_kg / 1000},
    (2, '+20% projects BAU', grown_projects * billed_kg / nullif(all_projects, 0) / 1000),
    (3, 'Flat-emissions target', billed_kg / 1000),
    (4, 'Stretch (-10% abs.)', 0.9 * billed_kg / 1000)
], recursive := true)
FROM portfolio_figures
