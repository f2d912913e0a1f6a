-- The weekly totals of known phones, with their master and whether they are in the fact.
-- uses: weekly_usage_totals, master_records
SELECT *, total_revenue >= 30 AND total_revenue < 99999999.995 AS in_fact
FROM weekly_usage_totals JOIN master_records USING (cell_phone_number)
