-- The fact rows of the subscribers who fit the database's columns.
-- uses: qualifying_fact, subscriber_dimension
SELECT fact_id, reporting_date, cell_phone_number, first_name, last_name, d.region,
       total_revenue, total_sms_count, total_call_count
FROM qualifying_fact JOIN subscriber_dimension d ON cell_phone_number_fk = cell_phone_number
WHERE (length(cell_phone_number) > 10 OR length(first_name) > 100 OR length(last_name) > 100
       OR length(d.region) > 50) IS NOT TRUE
  AND year(reporting_date) <= 9999
