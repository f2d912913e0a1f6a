-- The most used name among those that chains of well-attested aliases connect to each region name.
-- uses: region_alias_candidates
WITH RECURSIVE aliases AS (
    FROM region_alias_candidates WHERE shared_phones >= 3 AND overlap >= 0.15
), both_ways AS (
    SELECT region_a AS one, region_b AS other, phones_b AS phones FROM aliases
    UNION SELECT region_b, region_a, phones_a FROM aliases
), reached(folded_region, town, phones) AS (
    FROM both_ways
    UNION
    SELECT folded_region, other, both_ways.phones FROM reached JOIN both_ways ON one = town
)
SELECT folded_region, first(town ORDER BY phones DESC, town) AS town FROM reached GROUP BY folded_region
