-- The warehouse's total and matched share per region.
-- uses: region_intensity_mart
SELECT region_name, total_input_share, matched_input_share FROM region_intensity_mart
