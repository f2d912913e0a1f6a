-- Masters with each gap filled from the best-ranked record that has the value.
-- uses: ranked_subscribers
SELECT cell_phone_number,
       arg_min(first_name, survivor_rank) FILTER (folded_first IS NOT NULL) AS first_name,
       arg_min(last_name, survivor_rank) FILTER (folded_last IS NOT NULL) AS last_name,
       arg_min(date_of_birth, survivor_rank) AS date_of_birth,
       arg_min(sim_activation_date, survivor_rank) AS sim_activation_date,
       arg_min(region, survivor_rank) FILTER (folded_region IS NOT NULL) AS region,
       arg_min(source_system_name, survivor_rank) AS source_system_name,
       len(list_filter([
           min(survivor_rank) FILTER (folded_first IS NOT NULL),
           min(survivor_rank) FILTER (folded_last IS NOT NULL),
           min(survivor_rank) FILTER (r.date_of_birth IS NOT NULL),
           min(survivor_rank) FILTER (r.sim_activation_date IS NOT NULL),
           min(survivor_rank) FILTER (folded_region IS NOT NULL)
       ], lambda taken_from: taken_from > 1))::INT AS filled_fields
FROM ranked_subscribers r
WHERE cell_phone_number <> ''
GROUP BY cell_phone_number
