-- The first arrival at which each subscriber's running weekly revenue is at least 30.
-- uses: labelled_usage, master_records
SELECT DISTINCT ON (cell_phone_number, week_end_date) *
FROM (
    SELECT cell_phone_number, week_end_date, received_at AS alert_at,
           (sum(usage_event_revenue) OVER so_far)::DECIMAL(28,4) AS revenue_at_alert,
           count(*) OVER so_far AS events_at_alert
    FROM labelled_usage JOIN master_records USING (cell_phone_number)
    WHERE event_time IS NOT NULL
    WINDOW so_far AS (PARTITION BY cell_phone_number, week_end_date ORDER BY received_at)
)
WHERE revenue_at_alert >= 30
ORDER BY alert_at
