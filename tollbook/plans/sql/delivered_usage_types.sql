-- The lookup file in the shape of raw_usage_types.
-- uses: read_lookup_file
SELECT usage_event_type_id::TEXT AS usage_event_type_id, usage_type FROM read_lookup_file
