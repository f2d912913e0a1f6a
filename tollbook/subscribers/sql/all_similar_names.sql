-- Every pair of masters in one region whose full names share 70% of their pieces.
-- uses: master_records
WITH pieces AS (
    SELECT *, count(*) OVER (PARTITION BY cell_phone_number) AS piece_count
    FROM (
        SELECT DISTINCT cell_phone_number, folded_region,
               substring(full_name, unnest(range(1, length(full_name) - 1)), 3) AS piece
        FROM (SELECT *, folded_first || ' ' || folded_last AS full_name FROM master_records)
        WHERE cell_phone_number <> ''
    )
)
SELECT a.cell_phone_number AS phone_a, b.cell_phone_number AS phone_b, folded_region AS region,
       count(*) / (min(a.piece_count) + min(b.piece_count) - count(*)) AS similarity
FROM pieces a JOIN pieces b USING (folded_region, piece)
WHERE a.cell_phone_number < b.cell_phone_number
GROUP BY ALL HAVING similarity >= 0.7
