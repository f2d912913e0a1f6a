-- Every spelling of a phone with its standard form.
-- uses: raw_subscribers
WITH spellings AS (
    SELECT 'subscribers_' || lower(source_system_name) AS table_name, coalesce(cell_phone_number, '') AS raw_phone
    FROM raw_subscribers
    UNION ALL SELECT 'usage_records', coalesce(msisdn, '') FROM usage_records
), counted AS (
    SELECT *, regexp_replace(raw_phone, '[^0-9]', '', 'g') AS digits, count(*) AS row_count
    FROM spellings GROUP BY ALL
)
SELECT table_name, raw_phone,
       CASE length(digits) WHEN 11 THEN '0' || digits[3:] WHEN 9 THEN '0' || digits ELSE digits END
           AS cell_phone_number,
       length(cell_phone_number) = 10 AS is_ten_digits, row_count
FROM counted
