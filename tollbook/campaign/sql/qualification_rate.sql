-- The weekly funnel by region and source.
-- uses: subscriber_weeks, master_records
SELECT week_end_date, region, source_system_name, base_subscribers, count(*) AS active_subscribers,
       count(*) FILTER (in_fact) AS qualifiers, active_subscribers / base_subscribers AS active_rate,
       qualifiers / active_subscribers AS qualifying_rate
FROM subscriber_weeks JOIN (
    SELECT cell_phone_number, count(*) OVER (PARTITION BY region, source_system_name) AS base_subscribers
    FROM master_records
) USING (cell_phone_number)
GROUP BY week_end_date, region, source_system_name, base_subscribers
