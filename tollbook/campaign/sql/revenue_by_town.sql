-- Qualifying revenue by week and town, whichever of its names a subscriber's record uses.
-- uses: qualifying_weeks, master_records, town_names
SELECT reporting_date, coalesce(town, folded_region) AS town, count(DISTINCT fact.region) AS region_spellings,
       count(*) AS subscriber_count, sum(total_revenue)::DECIMAL(20,2) AS total_revenue
FROM qualifying_weeks fact
JOIN master_records ON cell_phone_number = cell_phone_number_fk
LEFT JOIN town_names USING (folded_region)
GROUP BY 1, 2
