-- Records grouped by everything that they can reach over shared phones and identities.
-- uses: ranked_subscribers
WITH RECURSIVE links AS (
    SELECT unique_id AS one, min(unique_id) OVER (PARTITION BY cell_phone_number) AS other
    FROM ranked_subscribers WHERE cell_phone_number NOT IN ('', '0000000000')
    UNION
    SELECT unique_id, min(unique_id) OVER (PARTITION BY date_of_birth, folded_first, folded_last)
    FROM ranked_subscribers
    WHERE date_of_birth IS NOT NULL AND folded_first IS NOT NULL AND folded_last IS NOT NULL
), both_ways AS (
    SELECT one, other FROM links UNION SELECT other, one FROM links
), reached(origin, unique_id) AS (
    SELECT unique_id, unique_id FROM ranked_subscribers
    UNION
    SELECT origin, other FROM reached JOIN both_ways ON one = unique_id WHERE other > origin
)
SELECT unique_id, cell_phone_number, cluster_id, count(*) OVER members AS cluster_records,
       count(DISTINCT cell_phone_number) FILTER (cell_phone_number NOT IN ('', '0000000000')) OVER members
           AS cluster_phones
FROM ranked_subscribers
JOIN (SELECT unique_id, min(origin) AS cluster_id FROM reached GROUP BY unique_id) USING (unique_id)
WINDOW members AS (PARTITION BY cluster_id)
