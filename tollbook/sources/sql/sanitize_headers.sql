-- Header fields with their safe names.
-- uses: split_lines
SELECT *, count(*) OVER (PARTITION BY table_name, file_name, lower(clean_name)) > 1 AS collides
FROM (
    SELECT *, trim(replace(regexp_replace(raw_name, '[^\pL\pN_]', '_', 'g'), '__', '_'), '_') AS clean_name
    FROM (
        SELECT table_name, file_name, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS raw_name
        FROM split_lines WHERE is_header AND table_name <> 'lookup_lines'
    )
)
