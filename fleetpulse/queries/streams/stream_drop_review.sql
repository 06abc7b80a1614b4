SELECT tenant_id, date_trunc('hour', _ingest_timestamp) AS ingest_hour, expectation,
       count(*) FILTER (NOT set_aside AND list_contains(failed, expectation)) AS failed_rows,
       count(*) AS input_rows,
       count(*) FILTER (is_streamed) AS output_rows,
       count(*) FILTER (NOT set_aside AND NOT is_streamed) AS review_rows
FROM judged,
     unnest(['event_timestamp_not_future', 'signal_strength_in_range', 'throughput_non_negative']) e(expectation)
GROUP BY ALL
HAVING failed_rows > 0
