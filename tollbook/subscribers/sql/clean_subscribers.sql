-- Subscriber records with normalised phones, parsed dates and a source priority.
-- uses: raw_subscribers
SELECT source_system_name, uniqueid,
       CASE length(digits) WHEN 11 THEN '0' || digits[3:] WHEN 9 THEN '0' || digits ELSE digits END
           AS cell_phone_number,
       first_name, last_name,
       CASE WHEN regexp_full_match(date_of_birth, '\d{1,2} \d{1,2} \d{4}') AND date_of_birth NOT LIKE '%0000'
            THEN try_strptime(date_of_birth, '%d %m %Y')::DATE END AS date_of_birth,
       CASE WHEN regexp_full_match(sim_activation_date, '\d{1,2} \d{1,2} \d{4}')
                 AND sim_activation_date NOT LIKE '%0000'
            THEN try_strptime(sim_activation_date, '%d %m %Y')::DATE END AS sim_activation_date,
       region, (source_system_name = 'A')::INT AS source_priority, delivery_date
FROM (SELECT *, regexp_replace(coalesce(cell_phone_number, ''), '[^0-9]', '', 'g') AS digits FROM raw_subscribers)
