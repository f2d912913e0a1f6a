-- What the three tables hold for each phone.
-- uses: subscriber_audit, subscriber_dimension, qualifying_weeks
SELECT cell_phone_number, source_system_name, audit_rows, master_rows,
       coalesce(week_rows, 0) AS fact_rows, coalesce(revenue, 0)::DECIMAL(20,2) AS fact_revenue
FROM subscriber_dimension
JOIN (
    SELECT cell_phone_number, count(*) AS audit_rows, count(*) FILTER (is_master_record) AS master_rows
    FROM subscriber_audit GROUP BY ALL
) USING (cell_phone_number)
LEFT JOIN (
    SELECT cell_phone_number_fk AS cell_phone_number, count(*) AS week_rows, sum(total_revenue) AS revenue
    FROM qualifying_weeks GROUP BY ALL
) USING (cell_phone_number)
