-- One master per phone.
-- uses: subscriber_audit
SELECT * EXCLUDE (unique_id, is_master_record) FROM subscriber_audit WHERE is_master_record
