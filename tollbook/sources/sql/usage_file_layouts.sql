-- Where each usage file has its four required columns.
-- uses: sanitize_headers, split_lines
WITH candidates AS (
    SELECT file_name, count(*)::INT AS column_count,
           min(column_no) FILTER (contains(upper(clean_name), 'MSISDN')) AS phone_column,
           list(column_no) FILTER (contains(upper(clean_name), 'USAGE_EVENT_TYPE_ID')) AS for_type,
           list(column_no) FILTER (contains(upper(clean_name), 'USAGE_EVENT_REVENUE')) AS for_revenue,
           list(column_no) FILTER (contains(upper(clean_name), 'USAGE_EVENT_DATE_TIME')) AS for_time
    FROM sanitize_headers WHERE table_name = 'usage_lines' GROUP BY file_name
), with_type AS (
    SELECT *, list_min(list_filter(for_type, lambda n: NOT list_contains([phone_column], n))) AS type_column
    FROM candidates
), with_revenue AS (
    SELECT *, list_min(list_filter(for_revenue, lambda n: NOT list_contains([phone_column, type_column], n)))
               AS revenue_column
    FROM with_type
), with_time AS (
    SELECT *, list_min(list_filter(
               for_time, lambda n: NOT list_contains([phone_column, type_column, revenue_column], n)
           )) AS time_column
    FROM with_revenue
), files AS (
    SELECT file_name, min(sep) AS sep, count(*) FILTER (NOT is_header AND line_text <> '') AS data_lines
    FROM split_lines WHERE table_name = 'usage_lines' GROUP BY file_name
)
SELECT file_name, sep AS "delimiter", column_count, phone_column, type_column, revenue_column, time_column,
       CASE WHEN phone_column IS NULL THEN 'MSISDN'
            WHEN type_column IS NULL THEN 'USAGE_EVENT_TYPE_ID'
            WHEN revenue_column IS NULL THEN 'USAGE_EVENT_REVENUE'
            WHEN time_column IS NULL THEN 'USAGE_EVENT_DATE_TIME' END AS missing_keyword,
       missing_keyword IS NULL AS accepted, data_lines
FROM with_time JOIN files USING (file_name)
