-- Every record's rank within its phone, and the rule on which it lost.
-- uses: ranked_subscribers, master_records
SELECT r.source_system_name, r.uniqueid, cell_phone_number, r.survivor_rank,
       count(*) OVER (PARTITION BY cell_phone_number) AS group_size,
       m.source_system_name AS master_source, m.uniqueid AS master_uniqueid,
       CASE WHEN r.survivor_rank = 1 THEN NULL
            WHEN r.source_priority < m.source_priority THEN 'priority'
            WHEN r.sim_activation_date IS DISTINCT FROM m.sim_activation_date THEN 'recency'
            ELSE 'arrival' END AS lost_on
FROM ranked_subscribers r JOIN master_records m USING (cell_phone_number)
