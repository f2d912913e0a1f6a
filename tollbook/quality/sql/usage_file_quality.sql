-- Flawed rows per usage file.
-- uses: typed_usage
SELECT file_name, count(*) AS row_count, count(*) - count(DISTINCT record_id) AS repeated_rows,
       count(*) - count(event_time) AS undated_rows, count(*) - count(usage_event_type_id) AS untyped_rows,
       count(*) FILTER (revenue_defaulted) AS defaulted_rows,
       count(*) FILTER (length(cell_phone_number) <> 10) AS odd_phone_rows,
       count(*) FILTER (received_at::DATE - event_time::DATE > 1) AS late_rows,
       max(received_at::DATE - event_time::DATE)::INT AS max_delay_days,
       defaulted_rows / row_count AS defaulted_share
FROM typed_usage GROUP BY file_name
