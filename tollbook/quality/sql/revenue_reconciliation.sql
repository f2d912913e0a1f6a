-- All labelled usage by week and by the first reason why it is not reported.
-- uses: classify_usage, subscriber_dimension
SELECT week_end_date,
       CASE WHEN event_time IS NULL THEN 'undated'
            WHEN week_total < 30 THEN 'below_threshold'
            WHEN source_system_name IS NULL THEN 'unknown_phone'
            WHEN round(week_total, 2) >= 100000000 THEN 'too_large'
            ELSE 'reported' END AS outcome,
       count(*) AS event_count, count(DISTINCT cell_phone_number) AS phone_count,
       sum(usage_event_revenue)::DECIMAL(28,4) AS revenue
FROM (
    SELECT *, sum(usage_event_revenue) OVER (PARTITION BY cell_phone_number, week_end_date) AS week_total
    FROM classify_usage
) LEFT JOIN subscriber_dimension USING (cell_phone_number)
GROUP BY ALL
