-- Each region's intensity against that of the material customer regions together.
-- uses: project_proxy_intensity
SELECT region_name, share AS total_input_share, matched_share AS matched_input_share,
       kg AS exact_allocated_emissions_kgco2,
       matched_share / nullif(share, 0) AS exact_input_coverage,
       kg / nullif(matched_share, 0) AS proxy_intensity_kg_per_input_share,
       material AS is_material_customer_region,
       proxy_intensity_kg_per_input_share
           / nullif(sum(kg) FILTER (material) OVER () / sum(matched_share) FILTER (material) OVER (), 0)
           AS proxy_index_vs_material_avg
FROM (
    SELECT region_name, sum(total_input_share) AS share, sum(matched_input_share) AS matched_share,
           sum(allocated_kg) AS kg,
           matched_share >= 0.05 AND NOT regexp_matches(region_name, 'admin|vpn.internal', 'is') AS material
    FROM project_proxy_intensity
    GROUP BY region_name
)
