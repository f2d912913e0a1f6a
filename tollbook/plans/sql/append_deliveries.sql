-- All records, numbered by load, source and arrival.
-- uses: clean_subscribers
SELECT row_number() OVER (ORDER BY load_no, source_system_name, uniqueid) AS record_key, load_no,
       source_system_name, uniqueid, cell_phone_number, first_name, last_name, date_of_birth,
       sim_activation_date, region
FROM (SELECT *, if(delivery_date < DATE '2025-01-01', 1, 2) AS load_no FROM clean_subscribers)
