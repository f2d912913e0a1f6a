-- Dated and undated rows per usage file.
-- uses: typed_usage
SELECT file_name, count(event_time) AS stored_rows, count(*) - count(event_time) AS quarantined_rows,
       coalesce(sum(usage_event_revenue) FILTER (event_time IS NOT NULL), 0)::DECIMAL(28,4) AS stored_revenue
FROM typed_usage GROUP BY file_name
