-- The baseline and saving of the three standard levers.
-- uses: standard_lever_hits
SELECT lever, coalesce(kg, 0) AS baseline_emissions_kgco2, rate AS illustrative_reduction_rate,
       coalesce(kg, 0) * rate AS illustrative_saving_kgco2
FROM (
    SELECT unnest([
        {lever: 'reduce_data_transfer_out', rate: 0.10::DOUBLE, kg: sum(emissions_kg) FILTER (is_transfer)},
        ('right_size_i3_4xlarge_fleet', 0.15, sum(emissions_kg) FILTER (is_fleet)),
        ('storage_lifecycle_hygiene', 0.10, sum(emissions_kg) FILTER (is_storage))
    ], recursive := true)
    FROM standard_lever_hits
)
