-- Each usage record once.
-- uses: typed_usage
SELECT DISTINCT record_id, received_at, cell_phone_number, event_time, usage_event_type_id, usage_event_revenue
FROM typed_usage
