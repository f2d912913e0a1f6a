-- Each week's qualifiers under six thresholds.
-- uses: subscriber_weeks
SELECT week_end_date, threshold, count(*) AS active_subscribers,
       count(*) FILTER (total_revenue >= threshold) AS qualifiers,
       coalesce(sum(total_revenue) FILTER (total_revenue >= threshold), 0)::DECIMAL(28,4) AS qualifying_revenue,
       qualifiers / active_subscribers AS qualifier_share
FROM subscriber_weeks, (SELECT unnest([10, 20, 30, 50, 100, 500]) AS threshold)
GROUP BY week_end_date, threshold
