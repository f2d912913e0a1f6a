-- Qualifying weeks with the region on record at the time.
-- uses: qualifying_fact, dimension_history
SELECT f.cell_phone_number_fk AS cell_phone_number, reporting_date, total_revenue, version_no,
       h.region AS region_then, f.region AS region_now,
       version_no IS NOT NULL AND h.region IS DISTINCT FROM f.region AS region_changed
FROM qualifying_fact f
ASOF LEFT JOIN dimension_history h
    ON f.cell_phone_number_fk = h.cell_phone_number AND f.reporting_date >= h.valid_from
