-- The fact of the usage received before the cutover against the fact of all usage.
-- uses: labelled_usage, master_records, qualifying_weeks
WITH earlier AS (
    SELECT cell_phone_number AS cell_phone_number_fk, week_end_date AS reporting_date,
           round(sum(usage_event_revenue), 2)::DECIMAL(10,2) AS old_revenue,
           count(*) FILTER (is_call) AS old_calls, count(*) FILTER (is_sms) AS old_sms
    FROM labelled_usage JOIN master_records USING (cell_phone_number)
    WHERE event_time IS NOT NULL AND received_at < DATE '2025-01-01'
    GROUP BY ALL HAVING sum(usage_event_revenue) >= 30 AND sum(usage_event_revenue) < 99999999.995
)
SELECT cell_phone_number_fk, reporting_date,
       CASE WHEN old_revenue IS NULL THEN 'insert'
            WHEN total_revenue IS NULL THEN 'delete'
            WHEN (old_revenue, old_calls, old_sms) = (total_revenue, total_call_count, total_sms_count) THEN 'keep'
            ELSE 'update' END AS merge_action,
       old_revenue, total_revenue, total_call_count, total_sms_count
FROM earlier FULL JOIN qualifying_weeks USING (cell_phone_number_fk, reporting_date)
