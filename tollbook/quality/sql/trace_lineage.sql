-- Fact rows with all raw records of their phone.
-- uses: qualifying_fact, ranked_subscribers, raw_subscribers
SELECT fact_id, s.cell_phone_number, reporting_date, unique_id, source_system_name, uniqueid,
       survivor_rank = 1 AS is_master_record, r.cell_phone_number AS raw_phone,
       r.sim_activation_date AS raw_activation_date, r.region AS raw_region
FROM ranked_subscribers s JOIN raw_subscribers r USING (source_system_name, uniqueid)
JOIN qualifying_fact ON cell_phone_number_fk = s.cell_phone_number
