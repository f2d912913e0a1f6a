-- The usage types with whole-number ids.
-- uses: raw_usage_types
SELECT CASE WHEN regexp_full_match(id_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND id = floor(id)
            THEN try_cast(id AS INT) END AS usage_event_type_id,
       usage_type
FROM (
    SELECT usage_event_type_id AS id_text, try_cast(usage_event_type_id AS DOUBLE) AS id, usage_type
    FROM raw_usage_types
)
