-- Typed events.
-- uses: typed_usage
SELECT record_id, cell_phone_number, event_time, week_end_date, usage_event_type_id, usage_event_revenue,
       revenue_defaulted
FROM typed_usage
