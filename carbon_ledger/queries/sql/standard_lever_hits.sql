-- Each bill line with a flag for each of the three standard levers.
-- uses: clean_bill
SELECT *, contains(lower(sku), 'data transfer out') AS is_transfer, contains(lower(sku), 'i3.4xlarge') AS is_fleet,
       regexp_matches(lower(sku), 'storage|snapshot|gp3|gb-month') AS is_storage
FROM clean_bill
