-- The fact without its key.
-- uses: subscriber_weeks
SELECT cell_phone_number AS cell_phone_number_fk, week_end_date AS reporting_date,
       round(total_revenue, 2)::DECIMAL(10,2) AS total_revenue, total_call_count, total_sms_count, region
FROM subscriber_weeks WHERE in_fact
