-- Weekly activity by week of activation.
-- uses: weekly_usage_totals, master_records
WITH members AS (
    SELECT cell_phone_number, date_trunc('week', sim_activation_date)::DATE + 6 AS cohort_week,
           count(*) OVER (PARTITION BY date_trunc('week', sim_activation_date)) AS cohort_size
    FROM master_records
)
SELECT cohort_week, ((week_end_date - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(*) AS active_subscribers, count(*) FILTER (total_revenue >= 30) AS qualifiers,
       sum(total_revenue)::DECIMAL(28,4) AS revenue, count(*) / cohort_size AS active_share
FROM members JOIN weekly_usage_totals USING (cell_phone_number)
WHERE week_end_date >= cohort_week
GROUP BY cohort_week, week_end_date, cohort_size
