-- Weeks from 25 to under 30, with the phone's earlier qualifying weeks.
-- uses: subscriber_weeks, qualifying_weeks
SELECT cell_phone_number, week_end_date, first_name, last_name, w.region, w.total_revenue,
       (30 - w.total_revenue)::DECIMAL(28,4) AS shortfall,
       count(reporting_date) AS earlier_qualifying_weeks, max(reporting_date) AS last_qualified
FROM subscriber_weeks w
LEFT JOIN qualifying_weeks ON cell_phone_number_fk = cell_phone_number AND reporting_date < week_end_date
WHERE w.total_revenue >= 25 AND w.total_revenue < 30
GROUP BY ALL
