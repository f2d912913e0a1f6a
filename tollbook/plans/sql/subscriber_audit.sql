-- Every record, numbered, with the master flag.
-- uses: ranked_subscribers
SELECT unique_id, cell_phone_number, first_name, last_name, date_of_birth, sim_activation_date, region,
       source_system_name, survivor_rank = 1 AS is_master_record
FROM ranked_subscribers
