-- Null and repeated keys.
-- uses: typed_usage_types, subscriber_audit, subscriber_dimension
SELECT table_name, key_value, if(key_value IS NULL, 'null_key', 'repeated_key') AS problem, count(*) AS row_count
FROM (
    SELECT 'usage_types' AS table_name, usage_event_type_id::TEXT AS key_value FROM typed_usage_types
    UNION ALL SELECT 'usage_records', record_id::TEXT FROM usage_records
    UNION ALL SELECT 'subscriber_audit', cell_phone_number FROM subscriber_audit
    UNION ALL SELECT 'subscriber_dimension', cell_phone_number FROM subscriber_dimension
)
GROUP BY table_name, key_value HAVING key_value IS NULL OR count(*) > 1
