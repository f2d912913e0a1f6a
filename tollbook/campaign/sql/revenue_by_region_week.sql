-- Qualifying revenue by week and region, against the week before.
-- uses: qualifying_weeks
WITH cells AS (
    SELECT reporting_date, region, count(*) AS subscriber_count, sum(total_revenue)::DECIMAL(20,2) AS total_revenue,
           sum(total_call_count)::BIGINT AS total_call_count, sum(total_sms_count)::BIGINT AS total_sms_count
    FROM qualifying_weeks GROUP BY ALL
)
SELECT cells.*, (cells.total_revenue - earlier.total_revenue)::DECIMAL(20,2) AS revenue_change
FROM cells LEFT JOIN cells earlier
    ON earlier.reporting_date = cells.reporting_date - 7 AND earlier.region IS NOT DISTINCT FROM cells.region
