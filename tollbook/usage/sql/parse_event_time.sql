-- Each record's time and week.
-- uses: typed_usage
SELECT DISTINCT record_id, event_time, week_end_date - 6 AS week_start_date, week_end_date FROM typed_usage
