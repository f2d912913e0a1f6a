-- Masters when the sources rank strictly A, B, C.
-- uses: ranked_subscribers
SELECT cell_phone_number, first_name, last_name, date_of_birth, sim_activation_date, region,
       source_system_name, uniqueid, survivor_rank > 1 AS differs_from_default
FROM ranked_subscribers
QUALIFY row_number() OVER (
    PARTITION BY cell_phone_number ORDER BY source_system_name, sim_activation_date DESC NULLS LAST, uniqueid
) = 1
