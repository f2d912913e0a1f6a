-- Each week's qualifiers against those of the week before.
-- uses: qualifying_weeks
WITH this_week AS (
    SELECT cell_phone_number_fk, reporting_date,
           reporting_date = min(reporting_date) OVER (PARTITION BY cell_phone_number_fk) AS is_first
    FROM qualifying_weeks
), week_before AS (
    SELECT cell_phone_number_fk, reporting_date + 7 AS reporting_date, true AS was_in FROM qualifying_weeks
)
SELECT reporting_date, count(*) FILTER (is_first) AS new_count,
       count(*) FILTER (NOT is_first AND was_in) AS retained_count,
       count(*) FILTER (NOT is_first AND was_in IS NULL) AS returned_count,
       count(*) FILTER (is_first IS NULL) AS lapsed_count
FROM this_week FULL JOIN week_before USING (cell_phone_number_fk, reporting_date)
GROUP BY ALL
