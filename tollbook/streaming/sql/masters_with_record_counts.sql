-- The dimension with the number of records behind each phone.
-- uses: subscriber_dimension, clean_subscribers
SELECT * FROM subscriber_dimension
JOIN (SELECT cell_phone_number, count(*) AS record_count FROM clean_subscribers GROUP BY ALL)
USING (cell_phone_number)
