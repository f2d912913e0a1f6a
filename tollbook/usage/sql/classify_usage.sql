-- Typed events with their label.
-- uses: labelled_usage
SELECT record_id, cell_phone_number, event_time, week_end_date, usage_event_type_id, usage_event_revenue,
       usage_type, is_sms, is_call
FROM labelled_usage
