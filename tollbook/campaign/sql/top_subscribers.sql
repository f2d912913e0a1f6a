-- The ten highest revenues of each week and region.
-- uses: qualifying_weeks, master_records
SELECT reporting_date, f.region,
       (row_number() OVER (cell ORDER BY total_revenue DESC, cell_phone_number))::INT AS revenue_rank,
       cell_phone_number, first_name, last_name, total_revenue,
       total_revenue::DOUBLE / (sum(total_revenue) OVER cell)::DOUBLE AS revenue_share
FROM qualifying_weeks f JOIN master_records ON cell_phone_number_fk = cell_phone_number
WINDOW cell AS (PARTITION BY reporting_date, f.region)
QUALIFY revenue_rank <= 10
