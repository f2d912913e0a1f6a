-- Qualifying weeks with their revenue if every event counted once.
-- uses: typed_usage, typed_usage_types, qualifying_weeks
WITH kept AS (
    SELECT raw_event, cell_phone_number, week_end_date, usage_event_type_id, usage_event_revenue,
           count(*) - 1 AS removed
    FROM typed_usage GROUP BY ALL
), removals AS (
    SELECT cell_phone_number, week_end_date, sum(removed)::BIGINT AS removed_rows FROM kept GROUP BY ALL
), totals AS (
    SELECT cell_phone_number, week_end_date, sum(usage_event_revenue)::DECIMAL(28,4) AS revenue_without_repeats
    FROM kept LEFT JOIN typed_usage_types USING (usage_event_type_id) GROUP BY ALL
)
SELECT cell_phone_number, reporting_date, removed_rows, total_revenue, revenue_without_repeats,
       revenue_without_repeats >= 30 AS still_qualifies
FROM removals JOIN totals USING (cell_phone_number, week_end_date)
JOIN qualifying_weeks ON cell_phone_number_fk = cell_phone_number AND reporting_date = week_end_date
WHERE removed_rows > 0
