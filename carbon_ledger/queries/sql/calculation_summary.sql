-- Concentration among projects, and the intensities today and under a flat target.
-- uses: portfolio_figures, project_hotspots, project_match_flag
SELECT allocated_projects AS projects_with_exact_allocation,
       (SELECT coalesce(sum(total_input_share), 0) FROM project_match_flag WHERE has_exact_allocation)
           AS weighted_input_share_on_exact_projects,
       (SELECT sum(exact_allocated_emissions_kgco2) FROM project_hotspots WHERE rank <= 10)
           / nullif(allocated_kg, 0) AS top_10_project_concentration,
       (SELECT sum(exact_allocated_emissions_kgco2) FROM project_hotspots
        WHERE rank <= greatest(1, round_even(all_projects / 100, 0)))
           / nullif(allocated_kg, 0) AS top_1pct_project_concentration,
       (SELECT sum(exact_allocated_emissions_kgco2) FROM project_hotspots
        WHERE rank <= greatest(1, round_even(all_projects / 20, 0)))
           / nullif(allocated_kg, 0) AS top_5pct_project_concentration,
       billed_kg / nullif(all_projects, 0) AS current_intensity_per_project,
       billed_kg / nullif(active_projects, 0) AS current_active_project_intensity,
       billed_kg / nullif(grown_projects, 0) AS flat_target_intensity_per_project,
       1 - flat_target_intensity_per_project / nullif(current_intensity_per_project, 0)
           AS required_intensity_reduction_share
FROM portfolio_figures
