-- Phones and type ids without a parent.
-- uses: clean_usage, weekly_usage_totals, qualifying_weeks, master_records, typed_usage_types
SELECT relation, cell_phone_number AS missing_key, count(*) AS child_rows
FROM (
    SELECT 'usage_phone' AS relation, cell_phone_number FROM clean_usage
    UNION ALL SELECT 'weekly_phone', cell_phone_number FROM weekly_usage_totals WHERE total_revenue >= 30
    UNION ALL SELECT 'fact_phone', cell_phone_number_fk FROM qualifying_weeks
) ANTI JOIN master_records USING (cell_phone_number)
GROUP BY ALL
UNION ALL
SELECT 'usage_type', usage_event_type_id::TEXT, count(*)
FROM clean_usage ANTI JOIN typed_usage_types USING (usage_event_type_id)
WHERE usage_event_type_id IS NOT NULL
GROUP BY ALL
