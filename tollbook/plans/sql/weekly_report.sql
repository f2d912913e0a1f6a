-- The weekly report, numbered.
-- uses: report_rows
SELECT row_number() OVER (ORDER BY reporting_date::INT DESC, total_revenue DESC, cell_phone_number) AS report_row, *
FROM report_rows
