-- The required fields of the accepted usage lines.
-- uses: data_lines, usage_file_layouts
SELECT file_name, line_no, coalesce(fields[phone_column], '') AS msisdn,
       coalesce(fields[type_column], '') AS usage_event_type_id,
       coalesce(fields[revenue_column], '') AS usage_event_revenue,
       coalesce(fields[time_column], '') AS usage_event_date_time
FROM data_lines l JOIN usage_file_layouts USING (file_name)
WHERE table_name = 'usage_lines' AND accepted AND len(fields) <= l.column_count
