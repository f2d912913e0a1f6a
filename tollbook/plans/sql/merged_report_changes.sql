-- The report rebuilt from feeds and files together, compared with that of the feeds alone.
-- reads: merged_subscribers as raw_subscribers
-- reads: merged_usage as raw_usage
-- uses: report_rows
SELECT later.*,
       CASE WHEN earlier.reporting_date IS NULL THEN 'new'
            WHEN later IS NOT DISTINCT FROM earlier THEN 'same' ELSE 'restated' END AS report_change
FROM report_rows later LEFT JOIN {{report_rows}} earlier
  ON later.reporting_date = earlier.reporting_date AND later.cell_phone_number = earlier.cell_phone_number
