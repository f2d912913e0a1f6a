-- The usage files in the shape of raw_usage.
-- uses: read_usage_files
SELECT *, line_no AS record_id, NULL::TIMESTAMP AS received_at FROM read_usage_files
