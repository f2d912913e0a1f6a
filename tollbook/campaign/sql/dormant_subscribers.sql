-- Former qualifiers without an event in the campaign's last four weeks.
-- uses: clean_usage, qualifying_weeks, master_records
SELECT cell_phone_number, first_name, last_name, region, last_event_date,
       (DATE '2025-02-02' - last_event_date)::INT AS silent_days, week_rows AS qualifying_weeks, qualifying_revenue
FROM master_records
JOIN (
    SELECT cell_phone_number, max(event_time)::DATE AS last_event_date
    FROM clean_usage WHERE event_time::DATE <= DATE '2025-02-02' GROUP BY ALL
) USING (cell_phone_number)
JOIN (
    SELECT cell_phone_number_fk AS cell_phone_number, count(*) AS week_rows,
           sum(total_revenue)::DECIMAL(20,2) AS qualifying_revenue
    FROM qualifying_weeks WHERE reporting_date <= DATE '2025-02-02' GROUP BY ALL
) USING (cell_phone_number)
WHERE silent_days >= 28
