-- The name under which reports show each region.
-- uses: clean_usage
SELECT DISTINCT region_name,
       if(suffix(region_name, '.hosting.example'), region_name[:-17], split_part(region_name, '.', 1)) AS short_name
FROM clean_usage
