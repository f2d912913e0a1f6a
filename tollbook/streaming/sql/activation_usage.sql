-- Each subscriber record's usage in the seven days from its activation.
-- uses: clean_subscribers, clean_usage
SELECT source_system_name, uniqueid, cell_phone_number, sim_activation_date, min(event_time) AS first_event_time,
       count(*) AS event_count, sum(usage_event_revenue)::DECIMAL(28,4) AS revenue
FROM clean_subscribers JOIN clean_usage USING (cell_phone_number)
WHERE cell_phone_number <> '' AND event_time::DATE BETWEEN sim_activation_date AND sim_activation_date + 6
GROUP BY ALL
