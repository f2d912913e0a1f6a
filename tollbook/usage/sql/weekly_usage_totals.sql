-- Usage per phone and week.
-- uses: labelled_usage
SELECT cell_phone_number, week_end_date, count(*) AS event_count,
       sum(usage_event_revenue)::DECIMAL(28,4) AS total_revenue,
       count(*) FILTER (is_call) AS total_call_count, count(*) FILTER (is_sms) AS total_sms_count
FROM labelled_usage WHERE event_time IS NOT NULL GROUP BY ALL
