-- The fact summed at four levels.
-- uses: qualifying_weeks
SELECT ['week_region', 'week', 'region', 'total'][grouping(reporting_date, region) + 1] AS summary_level,
       reporting_date, region, count(*) AS qualifying_weeks,
       count(DISTINCT cell_phone_number_fk) AS subscriber_count,
       coalesce(sum(total_revenue), 0)::DECIMAL(20,2) AS total_revenue,
       coalesce(sum(total_call_count), 0)::BIGINT AS total_call_count,
       coalesce(sum(total_sms_count), 0)::BIGINT AS total_sms_count
FROM qualifying_weeks GROUP BY CUBE (reporting_date, region)
