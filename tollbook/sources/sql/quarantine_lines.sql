-- The data lines that can't be loaded.
-- uses: data_lines, usage_file_layouts
SELECT table_name, l.file_name, line_no, line_text,
       CASE WHEN NOT accepted THEN 'missing_column' WHEN len(fields) > l.column_count THEN 'extra_fields' END
           AS reason
FROM data_lines l LEFT JOIN usage_file_layouts u ON table_name = 'usage_lines' AND l.file_name = u.file_name
WHERE reason IS NOT NULL
