-- The row counts of every stage.
-- uses: subscriber_audit, subscriber_dimension, clean_usage, classify_usage, weekly_usage_totals, qualifying_weeks
SELECT 'rows_a' AS metric, count(*) AS row_count FROM subscribers_a
UNION ALL SELECT 'rows_b', count(*) FROM subscribers_b
UNION ALL SELECT 'rows_c', count(*) FROM subscribers_c
UNION ALL SELECT 'audit_rows', count(*) FROM subscriber_audit
UNION ALL SELECT 'dimension_rows', count(*) FROM subscriber_dimension
UNION ALL SELECT 'usage_rows', count(*) FROM clean_usage
UNION ALL SELECT 'undated_events', count(*) FROM clean_usage WHERE event_time IS NULL
UNION ALL SELECT 'defaulted_revenues', count(*) FROM clean_usage WHERE revenue_defaulted
UNION ALL SELECT 'labelled_rows', count(*) FROM classify_usage
UNION ALL SELECT 'phone_weeks', count(*) FROM weekly_usage_totals
UNION ALL SELECT 'weeks_at_threshold', count(*) FROM weekly_usage_totals WHERE total_revenue >= 30
UNION ALL SELECT 'unknown_phone_weeks', count(*)
          FROM weekly_usage_totals ANTI JOIN subscriber_dimension USING (cell_phone_number)
          WHERE total_revenue >= 30
UNION ALL SELECT 'fact_rows', count(*) FROM qualifying_weeks
