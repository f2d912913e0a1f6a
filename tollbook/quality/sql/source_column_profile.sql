-- A profile of every text column of the subscriber sources.
-- uses: raw_subscribers
WITH column_names AS (
    SELECT ['cell_phone_number', 'first_name', 'last_name', 'date_of_birth', 'sim_activation_date', 'region'] AS listed
), tallies AS (
    SELECT *, count(*) AS times
    FROM (
        SELECT source_system_name, unnest(listed) AS column_name,
               unnest([cell_phone_number, first_name, last_name, date_of_birth, sim_activation_date, region]) AS val
        FROM raw_subscribers, column_names
    ) GROUP BY ALL
), declared AS (
    SELECT source_system_name, unnest(listed) AS column_name
    FROM (VALUES ('A'), ('B'), ('C')) sources(source_system_name), column_names
)
SELECT source_system_name, column_name, coalesce(sum(times), 0)::BIGINT AS row_count,
       coalesce(sum(times) FILTER (val IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(times) FILTER (val = ''), 0)::BIGINT AS empty_count,
       count(val) AS distinct_count, max(length(val))::INT AS max_length,
       first(val ORDER BY times DESC, val) FILTER (val <> '') AS top_value,
       coalesce(max(times) FILTER (val <> ''), 0) AS top_count
FROM declared LEFT JOIN tallies USING (source_system_name, column_name)
WHERE (source_system_name, column_name) <> ('C', 'date_of_birth')
GROUP BY ALL
