-- Each week's qualifying revenue by decile of subscribers.
-- uses: qualifying_weeks
SELECT reporting_date, decile, count(*) AS subscriber_count, min(total_revenue) AS min_revenue,
       max(total_revenue) AS max_revenue, sum(total_revenue)::DECIMAL(20,2) AS decile_revenue,
       max(so_far)::DOUBLE / max(week_revenue)::DOUBLE AS cumulative_share
FROM (
    SELECT *, (1 + 10 * (row_number() OVER ranked - 1) // count(*) OVER whole_week)::INT AS decile,
           sum(total_revenue) OVER ranked AS so_far, sum(total_revenue) OVER whole_week AS week_revenue
    FROM qualifying_weeks
    WINDOW whole_week AS (PARTITION BY reporting_date),
           ranked AS (PARTITION BY reporting_date ORDER BY total_revenue DESC, cell_phone_number_fk)
)
GROUP BY ALL
