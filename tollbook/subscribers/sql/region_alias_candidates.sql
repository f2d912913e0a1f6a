-- Pairs of regions that share at least two phones.
-- uses: ranked_subscribers
WITH sightings AS (
    SELECT cell_phone_number, folded_region, count(*) OVER (PARTITION BY folded_region) AS phones
    FROM ranked_subscribers
    WHERE cell_phone_number NOT IN ('', '0000000000') AND folded_region IS NOT NULL
    GROUP BY cell_phone_number, folded_region
)
SELECT a.folded_region AS region_a, b.folded_region AS region_b, count(*) AS shared_phones,
       a.phones AS phones_a, b.phones AS phones_b, count(*) / least(a.phones, b.phones) AS overlap
FROM sightings a JOIN sightings b
    ON a.cell_phone_number = b.cell_phone_number AND a.folded_region < b.folded_region
GROUP BY a.folded_region, b.folded_region, a.phones, b.phones HAVING count(*) >= 2
