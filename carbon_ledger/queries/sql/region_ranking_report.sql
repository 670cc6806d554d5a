-- The material regions by index, with bands.
-- uses: region_proxy_intensity, short_regions
SELECT row_number() OVER (ORDER BY proxy_index_vs_material_avg DESC, region_name) AS position,
       region_name, short_name AS label, proxy_index_vs_material_avg,
       CASE WHEN proxy_index_vs_material_avg > 1.5 THEN 'high'
            WHEN proxy_index_vs_material_avg < 1 THEN 'low'
            ELSE 'elevated' END AS band
FROM region_proxy_intensity
JOIN short_regions USING (region_name)
WHERE is_material_customer_region AND isfinite(proxy_index_vs_material_avg)
