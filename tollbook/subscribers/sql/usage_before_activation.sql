-- Subscribers with events before their activation day.
-- uses: clean_usage, master_records
SELECT cell_phone_number, sim_activation_date, source_system_name, count(*) AS early_events,
       sum(usage_event_revenue)::DECIMAL(28,4) AS early_revenue,
       min(event_time) AS first_early_time, max(event_time) AS last_early_time
FROM clean_usage JOIN master_records USING (cell_phone_number)
WHERE cell_phone_number <> '' AND event_time::DATE < sim_activation_date
GROUP BY ALL
