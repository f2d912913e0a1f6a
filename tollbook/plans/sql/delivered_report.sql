-- The weekly report over the delivered files.
-- reads: delivered_subscribers as raw_subscribers
-- reads: delivered_usage as raw_usage
-- reads: delivered_usage_types as raw_usage_types
-- uses: weekly_report
SELECT * FROM weekly_report
