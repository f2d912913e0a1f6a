-- Runs of consecutive qualifying weeks.
-- uses: qualifying_weeks
WITH marked AS (
    SELECT *, (lag(reporting_date) OVER (PARTITION BY cell_phone_number_fk ORDER BY reporting_date))
              IS DISTINCT FROM reporting_date - 7 AS starts_run
    FROM qualifying_weeks
), runs AS (
    SELECT cell_phone_number_fk AS cell_phone_number, first_week, max(reporting_date) AS last_week,
           count(*) AS week_count, sum(total_revenue)::DECIMAL(20,2) AS streak_revenue
    FROM (
        SELECT *, max(reporting_date) FILTER (starts_run)
                  OVER (PARTITION BY cell_phone_number_fk ORDER BY reporting_date) AS first_week
        FROM marked
    ) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY cell_phone_number ORDER BY week_count DESC, last_week DESC) = 1
          AS is_longest
FROM runs
