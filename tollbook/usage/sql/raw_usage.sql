-- The usage records as text.
SELECT * FROM usage_records
