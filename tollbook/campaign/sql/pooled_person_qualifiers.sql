-- The weeks in which one person's phones together reach the threshold.
-- uses: weekly_usage_totals, master_records
SELECT person_phone, week_end_date, count(*) AS active_phones,
       sum(total_revenue)::DECIMAL(28,4) AS pooled_revenue, max(total_revenue) AS best_phone_revenue,
       max(total_revenue) < 30 AS missed
FROM weekly_usage_totals JOIN (
    SELECT cell_phone_number,
           min(cell_phone_number) OVER (PARTITION BY date_of_birth, folded_first, folded_last) AS person_phone
    FROM master_records
    WHERE cell_phone_number <> '' AND date_of_birth IS NOT NULL
      AND folded_first IS NOT NULL AND folded_last IS NOT NULL
) USING (cell_phone_number)
GROUP BY ALL HAVING active_phones >= 2 AND pooled_revenue >= 30
