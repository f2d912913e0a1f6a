-- All subscriber records as text, under the common column names.
SELECT 'A' AS source_system_name, uniqueid, cell_number AS cell_phone_number, first_name, last_name,
       birthday AS date_of_birth, sim_activation_date, location_name AS region, delivery_date
FROM subscribers_a
UNION ALL
SELECT 'B', uniqueid, cell, given_name, surname, birth_date, activate, city, delivery_date FROM subscribers_b
UNION ALL
SELECT 'C', uniqueid, cellno, firstname, lastname, NULL, simdate, area, delivery_date FROM subscribers_c
