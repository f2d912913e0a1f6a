-- The accepted subscriber lines under the common column names, numbered per source.
-- uses: data_lines, sanitize_headers
WITH positions AS (
    SELECT file_name, upper(file_name[13]) AS source_system_name,
           min(column_no) FILTER (clean_name IN ('Cell_Number', 'Cell', 'CellNo')) AS phone_at,
           min(column_no) FILTER (clean_name IN ('First_Name', 'Name', 'FirstName')) AS first_at,
           min(column_no) FILTER (clean_name IN ('Last_Name', 'Surname', 'LastName')) AS last_at,
           min(column_no) FILTER (clean_name IN ('Birthday', 'Date')) AS birth_at,
           min(column_no) FILTER (clean_name IN ('SIM_Activation_Date', 'Activate', 'SIMDate')) AS activation_at,
           min(column_no) FILTER (clean_name IN ('Location', 'City', 'Area')) AS region_at
    FROM sanitize_headers
    WHERE table_name = 'subscriber_lines' AND regexp_matches(file_name, '^subscribers_[abc]')
    GROUP BY file_name
), padded AS (
    SELECT file_name, line_no, list_resize(fields, column_count, '') AS cells
    FROM data_lines WHERE table_name = 'subscriber_lines' AND len(fields) <= column_count
)
SELECT source_system_name,
       row_number() OVER (PARTITION BY source_system_name ORDER BY file_name, line_no) AS uniqueid,
       file_name, line_no, cells[phone_at] AS cell_phone_number, cells[first_at] AS first_name,
       cells[last_at] AS last_name, cells[birth_at] AS date_of_birth,
       cells[activation_at] AS sim_activation_date, cells[region_at] AS region
FROM padded JOIN positions USING (file_name)
