-- Usage records with typed fields, and the raw fields as one value.
-- uses: raw_usage
WITH parts AS (
    SELECT *, regexp_replace(coalesce(msisdn, ''), '[^0-9]', '', 'g') AS digits,
           trim(usage_event_date_time, ' ') AS stamp
    FROM raw_usage
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(stamp, '(\d\d?/\d\d?/\d{4}|\d\d? \d\d? \d{4}|\d{4}-\d\d-\d\d)'
                                              || '( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
                     AND stamp NOT LIKE '%0000%'
                THEN try_strptime(stamp, [
                    '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y',
                    '%d %m %Y %H:%M:%S', '%d %m %Y %H:%M', '%d %m %Y',
                    '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'
                ]) END AS event_time,
           CASE WHEN regexp_full_match(usage_event_type_id, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(usage_event_type_id AS DOUBLE) END AS type_number,
           CASE WHEN regexp_full_match(usage_event_revenue, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(try_cast(usage_event_revenue AS DECIMAL(38,4)) AS DECIMAL(18,4)) END AS amount
    FROM parts
)
SELECT record_id, file_name, received_at,
       [msisdn, usage_event_date_time, parsed.usage_event_type_id, parsed.usage_event_revenue] AS raw_event,
       CASE length(digits) WHEN 11 THEN '0' || digits[3:] WHEN 9 THEN '0' || digits ELSE digits END
           AS cell_phone_number,
       event_time, event_time::DATE + (7 - isodow(event_time))::INT AS week_end_date,
       CASE WHEN type_number = floor(type_number) THEN try_cast(type_number AS INT) END AS usage_event_type_id,
       coalesce(amount, 0)::DECIMAL(18,4) AS usage_event_revenue, amount IS NULL AS revenue_defaulted,
       CASE WHEN regexp_full_match(parsed.usage_event_revenue, ' *[+-]?\d+,\d+ *')
            THEN try_cast(replace(parsed.usage_event_revenue, ',', '.') AS DECIMAL(18,4)) END AS comma_revenue
FROM parsed
