-- The records that no record delivered by the same date outranks, as versions of their phone.
-- uses: ranked_subscribers
SELECT cell_phone_number, (row_number() OVER versions)::INT AS version_no,
       delivery_date AS valid_from, lead(delivery_date) OVER versions AS valid_to,
       source_system_name, uniqueid, first_name, last_name, date_of_birth, sim_activation_date, region
FROM (
    SELECT * FROM ranked_subscribers
    QUALIFY survivor_rank = min(survivor_rank) OVER (PARTITION BY cell_phone_number ORDER BY delivery_date)
)
WINDOW versions AS (PARTITION BY cell_phone_number ORDER BY delivery_date)
