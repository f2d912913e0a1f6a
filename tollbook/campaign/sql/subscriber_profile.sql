-- Usage and campaign figures per subscriber.
-- uses: classify_usage, subscriber_weeks, master_records
WITH dated AS (
    SELECT * FROM classify_usage WHERE event_time IS NOT NULL
), main_types AS (
    SELECT cell_phone_number, usage_event_type_id AS main_type_id
    FROM dated WHERE usage_event_type_id IS NOT NULL GROUP BY cell_phone_number, usage_event_type_id
    QUALIFY row_number() OVER (PARTITION BY cell_phone_number ORDER BY count(*) DESC, usage_event_type_id) = 1
), qualified AS (
    SELECT cell_phone_number, count(*) AS week_rows FROM subscriber_weeks WHERE in_fact GROUP BY ALL
)
SELECT cell_phone_number, region, count(event_time) AS event_count,
       count(*) FILTER (is_call) AS total_call_count, count(*) FILTER (is_sms) AS total_sms_count,
       count(DISTINCT event_time::DATE) AS active_days,
       coalesce(sum(usage_event_revenue), 0)::DECIMAL(28,4) AS total_revenue,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       main_type_id, coalesce(week_rows, 0) AS qualifying_weeks
FROM master_records LEFT JOIN dated USING (cell_phone_number)
LEFT JOIN main_types USING (cell_phone_number) LEFT JOIN qualified USING (cell_phone_number)
GROUP BY ALL
