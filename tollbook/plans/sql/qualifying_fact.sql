-- The qualifying weeks, numbered.
-- uses: qualifying_weeks
SELECT row_number() OVER (ORDER BY cell_phone_number_fk, reporting_date) AS fact_id, * FROM qualifying_weeks
