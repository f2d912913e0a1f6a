-- Phones by the sources that hold them and the source of their master.
-- uses: ranked_subscribers
SELECT sources, master_source, count(*) AS phone_count, sum(records)::BIGINT AS record_count,
       count(*) FILTER (records > length(sources)) AS repeated_in_source
FROM (
    SELECT string_agg(DISTINCT source_system_name, '' ORDER BY source_system_name) AS sources,
           arg_min(source_system_name, survivor_rank) AS master_source, count(*) AS records
    FROM ranked_subscribers GROUP BY cell_phone_number
)
GROUP BY ALL
