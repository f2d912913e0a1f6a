-- The usage feed together with the usage files.
-- uses: delivered_usage
SELECT * FROM usage_records UNION ALL BY NAME SELECT * FROM delivered_usage
