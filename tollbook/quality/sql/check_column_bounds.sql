-- Values wider than their columns.
-- uses: subscriber_audit, subscriber_weeks
WITH records AS (
    SELECT 'audit' AS table_name, unique_id::TEXT AS row_key, 255 AS name_width, * FROM subscriber_audit
    UNION ALL SELECT 'dimension', cell_phone_number, 100, * FROM subscriber_audit WHERE is_master_record
), sizes AS (
    SELECT table_name, row_key, unnest(['cell_phone_number', 'first_name', 'last_name', 'region']) AS column_name,
           length(unnest([cell_phone_number, first_name, last_name, region]))::INT AS actual_size,
           unnest([10, name_width, name_width, 50]) AS allowed_size
    FROM records
    UNION ALL
    SELECT 'fact', cell_phone_number || ':' || week_end_date, 'total_revenue',
           (strpos(round(total_revenue, 2)::TEXT, '.') - 1)::INT, 8
    FROM subscriber_weeks WHERE total_revenue >= 30
)
SELECT * FROM sizes WHERE actual_size > allowed_size
