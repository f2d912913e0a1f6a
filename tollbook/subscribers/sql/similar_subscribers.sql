-- Pairs of masters with one birth date and names at most one edit apart, by comparing all of them.
-- DuckDB's edit distance counts bytes, so the names are compared by their common start and end.
-- uses: master_records
WITH people AS (
    SELECT * FROM master_records
    WHERE cell_phone_number <> '' AND folded_first IS NOT NULL AND folded_last IS NOT NULL
), pairs AS (
    SELECT a.cell_phone_number AS phone_a, b.cell_phone_number AS phone_b, a.date_of_birth,
           if(a.folded_first = b.folded_first, a.folded_last, a.folded_first) AS x,
           if(a.folded_first = b.folded_first, b.folded_last, b.folded_first) AS y
    FROM people a JOIN people b ON a.date_of_birth = b.date_of_birth AND a.cell_phone_number < b.cell_phone_number
    WHERE a.folded_first = b.folded_first OR a.folded_last = b.folded_last
)
SELECT phone_a, phone_b, date_of_birth, (x <> y)::INT AS name_distance
FROM (SELECT *, greatest(length(x), length(y)) AS longer FROM pairs WHERE abs(length(x) - length(y)) <= 1)
WHERE list_bool_or(list_transform(
    range(longer), lambda i: left(x, i) = left(y, i) AND right(x, longer - i - 1) = right(y, longer - i - 1)
))
