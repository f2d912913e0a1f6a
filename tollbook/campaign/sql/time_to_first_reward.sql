-- The share of the campaign's new SIMs that has earned a reward so many weeks after activation.
-- uses: master_records, qualifying_weeks
WITH sims AS (
    SELECT cell_phone_number, source_system_name,
           sim_activation_date + (7 - isodow(sim_activation_date))::INT AS first_week
    FROM master_records WHERE sim_activation_date BETWEEN '2024-11-04' AND '2025-02-02'
), sim_weeks AS (
    SELECT *, unnest(range((DATE '2025-02-02' - first_week) // 7 + 1))::INT AS weeks_since FROM sims
), waits AS (
    SELECT source_system_name, weeks_since, reporting_date,
           count(reporting_date) OVER (
               PARTITION BY cell_phone_number ORDER BY weeks_since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS earlier_rewards
    FROM sim_weeks LEFT JOIN qualifying_weeks
        ON cell_phone_number_fk = cell_phone_number AND reporting_date = first_week + 7 * weeks_since
), steps AS (
    SELECT source_system_name, weeks_since, count(*) AS waiting_sims, count(reporting_date) AS first_rewards
    FROM waits WHERE earlier_rewards = 0 GROUP BY ALL
)
SELECT *, 1 - product(1 - first_rewards / waiting_sims) OVER (PARTITION BY source_system_name ORDER BY weeks_since)
              AS rewarded_share
FROM steps
