-- The seven-day windows that reach the threshold.
-- uses: classify_usage, subscriber_weeks
WITH daily AS (
    SELECT cell_phone_number, week_end_date, event_time::DATE AS event_date, count(*) AS events,
           sum(usage_event_revenue) AS revenue
    FROM classify_usage GROUP BY ALL
)
SELECT ends.cell_phone_number, ends.event_date AS window_end, sum(inside.events)::BIGINT AS window_events,
       sum(inside.revenue)::DECIMAL(28,4) AS window_revenue, total_revenue >= 30 AS calendar_week_qualifies
FROM daily ends JOIN subscriber_weeks USING (cell_phone_number, week_end_date)
JOIN daily inside ON inside.cell_phone_number = ends.cell_phone_number
    AND inside.event_date BETWEEN ends.event_date - 6 AND ends.event_date
GROUP BY ALL HAVING window_revenue >= 30
