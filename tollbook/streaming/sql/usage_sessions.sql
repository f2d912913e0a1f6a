-- Runs of a phone's events without a pause of more than 30 minutes.
-- uses: clean_usage
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY cell_phone_number ORDER BY event_time)
                           + INTERVAL 30 MINUTES AS after_pause
    FROM clean_usage WHERE event_time IS NOT NULL AND cell_phone_number <> ''
)
SELECT cell_phone_number, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS event_count, sum(usage_event_revenue)::DECIMAL(28,4) AS revenue
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY cell_phone_number ORDER BY event_time) AS session_no
    FROM marked
)
GROUP BY cell_phone_number, session_no
