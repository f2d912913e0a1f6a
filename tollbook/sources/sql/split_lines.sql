-- Every delivered line with its file's delimiter and its unquoted fields.
WITH all_lines AS (
    SELECT 'subscriber_lines' AS table_name, * FROM subscriber_lines
    UNION ALL SELECT 'usage_lines', * FROM usage_lines
    UNION ALL SELECT 'lookup_lines', * FROM lookup_lines
), with_header AS (
    SELECT *, line_no = min(line_no) OVER own_file AS is_header,
           regexp_replace(arg_min(line_text, line_no) OVER own_file, '"[^"]*"', '', 'g') AS bare_header
    FROM all_lines WINDOW own_file AS (PARTITION BY table_name, file_name)
), with_delimiter AS (
    SELECT *, if(is_header AND line_text[1] = chr(65279), line_text[2:], line_text) AS body,
           if(table_name = 'usage_lines' AND bare_header NOT LIKE '%;%' AND bare_header LIKE '%,%', ',', ';') AS sep
    FROM with_header
)
SELECT table_name, file_name, line_no, line_text, is_header, sep,
       list_transform(
           if(sep = ';', regexp_extract_all(body || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
                         regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^,]*),', 1)),
           lambda field: if(regexp_full_match(field, '"(?:[^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
       ) AS fields
FROM with_delimiter
