-- The subscribers' weeks that change if events with an impossible date move to the day before they landed.
-- uses: labelled_usage, master_records
WITH events AS (
    SELECT cell_phone_number, usage_event_revenue AS revenue, week_end_date AS loaded_week,
           if(received_at::DATE - event_time::DATE BETWEEN -1 AND 365, week_end_date,
              received_at::DATE - 1 + (7 - isodow(received_at::DATE - 1))::INT) AS likely_week
    FROM labelled_usage JOIN master_records USING (cell_phone_number)
    WHERE event_time IS NOT NULL
), loaded AS (
    SELECT cell_phone_number, loaded_week AS week_end_date, sum(revenue) AS revenue,
           count(*) FILTER (loaded_week != likely_week) AS moved
    FROM events GROUP BY ALL
), repaired AS (
    SELECT cell_phone_number, likely_week AS week_end_date, sum(revenue) AS revenue,
           count(*) FILTER (loaded_week != likely_week) AS moved
    FROM events GROUP BY ALL
)
SELECT cell_phone_number, week_end_date,
       coalesce(loaded.moved, 0) AS events_moved_out, coalesce(repaired.moved, 0) AS events_moved_in,
       coalesce(loaded.revenue, 0)::DECIMAL(28,4) AS total_revenue,
       coalesce(repaired.revenue, 0)::DECIMAL(28,4) AS repaired_revenue,
       CASE WHEN (total_revenue >= 30) = (repaired_revenue >= 30) THEN 'same'
            WHEN total_revenue >= 30 THEN 'lost' ELSE 'gained' END AS effect
FROM loaded FULL JOIN repaired USING (cell_phone_number, week_end_date)
WHERE loaded.moved > 0 OR repaired.moved > 0
