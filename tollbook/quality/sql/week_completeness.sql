-- Each week's qualifiers as they stood some days after its Sunday, against the final ones.
-- uses: labelled_usage, master_records
WITH totals AS (
    SELECT cell_phone_number, week_end_date, grace_days, count(*) AS events,
           count(*) FILTER (received_at::DATE <= week_end_date + grace_days) AS received,
           sum(usage_event_revenue) >= 30 AS in_the_end,
           sum(if(received_at::DATE <= week_end_date + grace_days, usage_event_revenue, 0)) >= 30 AS at_close
    FROM labelled_usage JOIN master_records USING (cell_phone_number),
         (SELECT unnest([1, 2, 3, 7, 14, 28]) AS grace_days)
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT week_end_date, grace_days, sum(received) / sum(events) AS received_share,
       count(*) FILTER (in_the_end) AS final_qualifiers,
       count(*) FILTER (in_the_end AND NOT at_close) AS missed_qualifiers,
       count(*) FILTER (at_close AND NOT in_the_end) AS false_qualifiers
FROM totals GROUP BY ALL
