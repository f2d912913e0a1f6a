-- The fact against one rebuilt with decimal commas read as points.
-- uses: labelled_usage, master_records, qualifying_weeks
WITH rebuilt AS (
    SELECT cell_phone_number AS cell_phone_number_fk, week_end_date AS reporting_date,
           sum(coalesce(comma_revenue, usage_event_revenue)) AS revenue
    FROM labelled_usage JOIN master_records USING (cell_phone_number)
    WHERE event_time IS NOT NULL
    GROUP BY ALL HAVING revenue >= 30 AND revenue < 99999999.995
)
SELECT cell_phone_number_fk, reporting_date, f.total_revenue AS old_revenue,
       round(revenue, 2)::DECIMAL(10,2) AS total_revenue,
       CASE WHEN f.total_revenue IS NULL THEN 'gained' WHEN revenue IS NULL THEN 'lost'
            WHEN f.total_revenue = round(revenue, 2) THEN 'same' ELSE 'changed' END AS effect
FROM qualifying_weeks f FULL JOIN rebuilt USING (cell_phone_number_fk, reporting_date)
