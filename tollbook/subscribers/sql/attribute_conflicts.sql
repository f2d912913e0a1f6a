-- Phones and attributes with more than one value.
-- uses: ranked_subscribers
WITH attribute_values AS (
    SELECT cell_phone_number, survivor_rank,
           unnest(['first_name', 'last_name', 'region', 'date_of_birth', 'sim_activation_date']) AS attribute_name,
           unnest([folded_first, folded_last, folded_region, date_of_birth::TEXT, sim_activation_date::TEXT]) AS val
    FROM ranked_subscribers WHERE cell_phone_number <> ''
), tallies AS (
    SELECT cell_phone_number, attribute_name, val, count(*) AS votes, min(survivor_rank) = 1 AS in_master
    FROM attribute_values WHERE val IS NOT NULL GROUP BY ALL
)
SELECT cell_phone_number, attribute_name, count(*) AS value_count, sum(votes)::BIGINT AS record_count,
       min(val) FILTER (in_master) AS master_value, first(val ORDER BY votes DESC, val) AS majority_value
FROM tallies GROUP BY ALL HAVING count(*) > 1
