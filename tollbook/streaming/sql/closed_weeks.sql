-- Each week's usage from before and after the Thursday on which it closes.
-- uses: typed_usage
SELECT cell_phone_number, week_end_date,
       count(*) FILTER (on_time) AS on_time_events,
       sum(if(on_time, usage_event_revenue, 0))::DECIMAL(28,4) AS on_time_revenue,
       count(*) FILTER (NOT on_time) AS late_events,
       sum(if(on_time, 0, usage_event_revenue))::DECIMAL(28,4) AS late_revenue,
       (on_time_revenue >= 30) <> (sum(usage_event_revenue) >= 30) AS verdict_changed
FROM (SELECT *, received_at < week_end_date + 4 AS on_time FROM typed_usage WHERE event_time IS NOT NULL)
GROUP BY cell_phone_number, week_end_date
