-- Copies of events by their file and their original's file.
-- uses: typed_usage
WITH records AS (
    SELECT *, record_id > min(record_id) OVER same_event AS is_copy,
           arg_min(file_name, record_id) OVER same_event AS original_file
    FROM (SELECT DISTINCT record_id, file_name, raw_event, usage_event_revenue FROM typed_usage)
    WINDOW same_event AS (PARTITION BY raw_event)
), files AS (
    SELECT file_name, count(*) AS file_records, bool_and(is_copy) AS whole_file FROM records GROUP BY ALL
)
SELECT file_name, original_file, count(*) AS copy_count, sum(usage_event_revenue)::DECIMAL(28,4) AS copy_revenue,
       file_records, whole_file
FROM records JOIN files USING (file_name) WHERE is_copy GROUP BY ALL
