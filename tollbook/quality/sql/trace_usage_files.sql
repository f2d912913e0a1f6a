-- Fact rows with the files that make up their revenue.
-- uses: labelled_usage, subscriber_weeks
SELECT cell_phone_number, week_end_date AS reporting_date, file_name, count(*) AS event_count,
       sum(usage_event_revenue)::DECIMAL(28,4) AS file_revenue,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id,
       min(total_revenue) - sum(usage_event_revenue) < 30 AS is_decisive
FROM labelled_usage JOIN subscriber_weeks USING (cell_phone_number, week_end_date)
WHERE in_fact GROUP BY ALL
