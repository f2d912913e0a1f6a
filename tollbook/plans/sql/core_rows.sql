-- Every row of the six core tables under the common column names.
-- uses: raw_subscribers, subscriber_audit, subscriber_dimension, qualifying_fact
SELECT table_name, row_key, cell_phone_number, first_name, last_name, date_of_birth, sim_activation_date, region,
       delivery_date, source_system_name, is_master_record, reporting_date, total_revenue, total_call_count,
       total_sms_count
FROM (
    SELECT 'staging_' || lower(source_system_name) AS table_name, uniqueid::TEXT AS row_key,
           * EXCLUDE (source_system_name)
    FROM raw_subscribers
    UNION ALL BY NAME
    SELECT 'audit' AS table_name, unique_id::TEXT AS row_key,
           * REPLACE (date_of_birth::TEXT AS date_of_birth, sim_activation_date::TEXT AS sim_activation_date)
    FROM subscriber_audit
    UNION ALL BY NAME
    SELECT 'dimension' AS table_name, cell_phone_number AS row_key,
           * REPLACE (date_of_birth::TEXT AS date_of_birth, sim_activation_date::TEXT AS sim_activation_date)
    FROM subscriber_dimension
    UNION ALL BY NAME
    SELECT 'fact' AS table_name, fact_id::TEXT AS row_key, cell_phone_number_fk AS cell_phone_number, *
    FROM qualifying_fact
)
