-- Spellings of unknown phones that a simple repair turns into a known phone.
-- uses: typed_usage, master_records
WITH spellings AS (
    SELECT raw_event[1] AS raw_phone, cell_phone_number, regexp_replace(raw_event[1], '[^0-9.]', '', 'g') AS bare,
           count(*) AS event_count, sum(usage_event_revenue)::DECIMAL(28,4) AS revenue
    FROM typed_usage ANTI JOIN master_records USING (cell_phone_number) GROUP BY ALL
)
SELECT raw_phone, cell_phone_number,
       CASE WHEN regexp_full_match(bare, '0027\d{9}') THEN 'dialling_prefix'
            WHEN regexp_full_match(bare, '270\d{9}') THEN 'zero_after_country_code'
            WHEN regexp_full_match(bare, '(27)?\d{9}\.0') THEN 'read_as_float' END AS damage,
       '0' || right(split_part(bare, '.', 1), 9) AS suggested_phone, event_count, revenue
FROM spellings
WHERE damage IS NOT NULL AND suggested_phone IN (SELECT m.cell_phone_number FROM master_records m)
