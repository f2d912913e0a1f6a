-- Cleaned records with their arrival number, their rank within their phone, and folded texts.
-- uses: clean_subscribers
SELECT *,
       row_number() OVER (ORDER BY source_system_name, uniqueid) AS unique_id,
       row_number() OVER (
           PARTITION BY cell_phone_number
           ORDER BY source_priority DESC, sim_activation_date DESC NULLS LAST, source_system_name, uniqueid
       ) AS survivor_rank,
       nullif(lower(trim(first_name, ' ')), '') AS folded_first,
       nullif(lower(trim(last_name, ' ')), '') AS folded_last,
       nullif(lower(trim(region, ' ')), '') AS folded_region
FROM clean_subscribers
