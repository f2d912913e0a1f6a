-- The non-empty lines after each header, with the header's number of fields.
-- uses: split_lines
SELECT *, max(len(fields)) FILTER (is_header) OVER (PARTITION BY table_name, file_name) AS column_count
FROM split_lines QUALIFY NOT is_header AND line_text <> ''
