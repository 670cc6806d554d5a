-- All projects, the active ones and those with an allocation.
-- uses: portfolio_figures
SELECT unnest([
    {position: 1::BIGINT, label: 'All projects in source', projects: all_projects},
    (2, 'Projects with >0% share', active_projects),
    (3, 'Projects in exact mapped subset', allocated_projects)
], recursive := true)
FROM portfolio_figures
