-- The accepted lines of the two-column lookup files.
-- uses: data_lines
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(fields[1], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND id = floor(id)
            THEN try_cast(id AS INT) END AS usage_event_type_id,
       CASE WHEN fields[2] NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
            THEN fields[2] END AS usage_type
FROM (SELECT *, try_cast(fields[1] AS DOUBLE) AS id FROM data_lines)
WHERE table_name = 'lookup_lines' AND column_count = 2 AND len(fields) <= 2
