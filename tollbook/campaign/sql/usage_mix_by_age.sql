-- Usage by age band and type.
-- uses: classify_usage, master_records
SELECT CASE WHEN date_of_birth <= event_time
            THEN (strftime(event_time, '%Y%m%d')::INT - strftime(date_of_birth, '%Y%m%d')::INT) // 100000 * 10
       END AS age_band,
       usage_type, count(*) AS event_count, count(DISTINCT cell_phone_number) AS subscriber_count,
       sum(usage_event_revenue)::DECIMAL(28,4) AS revenue
FROM classify_usage JOIN master_records USING (cell_phone_number)
WHERE event_time IS NOT NULL GROUP BY ALL
