-- The weekly report in no order.
-- uses: qualifying_weeks, master_records
SELECT strftime(f.reporting_date, '%Y%m%d') AS reporting_date,
       strftime(f.reporting_date - 6, '%Y%m%d') AS week_start_date,
       strftime(f.reporting_date, '%Y%m%d') AS week_end_date,
       m.region, cell_phone_number, first_name, last_name, total_revenue, total_sms_count, total_call_count
FROM qualifying_weeks f JOIN master_records m ON cell_phone_number_fk = cell_phone_number
