-- The masters, and whether each came before the cutover, replaced one that did, or is new.
-- uses: ranked_subscribers
SELECT cell_phone_number, first_name, last_name, date_of_birth, sim_activation_date, region,
       source_system_name, uniqueid,
       CASE WHEN delivery_date < DATE '2025-01-01' THEN 'keep'
            WHEN min(delivery_date) OVER (PARTITION BY cell_phone_number) < DATE '2025-01-01' THEN 'update'
            ELSE 'insert' END AS merge_action
FROM ranked_subscribers QUALIFY survivor_rank = 1
