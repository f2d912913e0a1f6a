-- Qualifying revenue by region, with a column per campaign week.
-- uses: qualifying_weeks
SELECT region, COLUMNS(* EXCLUDE (region))::DECIMAL(20,2)
FROM (
    SELECT region,
           sum(total_revenue) FILTER (reporting_date = '2024-11-10') AS w20241110,
           sum(total_revenue) FILTER (reporting_date = '2024-11-17') AS w20241117,
           sum(total_revenue) FILTER (reporting_date = '2024-11-24') AS w20241124,
           sum(total_revenue) FILTER (reporting_date = '2024-12-01') AS w20241201,
           sum(total_revenue) FILTER (reporting_date = '2024-12-08') AS w20241208,
           sum(total_revenue) FILTER (reporting_date = '2024-12-15') AS w20241215,
           sum(total_revenue) FILTER (reporting_date = '2024-12-22') AS w20241222,
           sum(total_revenue) FILTER (reporting_date = '2024-12-29') AS w20241229,
           sum(total_revenue) FILTER (reporting_date = '2025-01-05') AS w20250105,
           sum(total_revenue) FILTER (reporting_date = '2025-01-12') AS w20250112,
           sum(total_revenue) FILTER (reporting_date = '2025-01-19') AS w20250119,
           sum(total_revenue) FILTER (reporting_date = '2025-01-26') AS w20250126,
           sum(total_revenue) FILTER (reporting_date = '2025-02-02') AS w20250202,
           sum(total_revenue) FILTER (reporting_date NOT BETWEEN '2024-11-10' AND '2025-02-02') AS other_weeks,
           sum(total_revenue) AS all_weeks
    FROM qualifying_weeks GROUP BY region
)
