-- The subscriber feeds followed, within each source, by the staged files.
-- uses: delivered_subscribers
SELECT * EXCLUDE (is_delivered, file_name, line_no)
         REPLACE (row_number() OVER (PARTITION BY source_system_name ORDER BY is_delivered, uniqueid) AS uniqueid)
FROM (
    SELECT *, false AS is_delivered FROM {{raw_subscribers}}
    UNION ALL BY NAME
    SELECT *, true AS is_delivered FROM delivered_subscribers
)
