SELECT tenant_id,
       count(*) AS input_rows,
       count(*) FILTER (set_aside) AS critical_rows,
       count(*) FILTER (NOT set_aside AND NOT is_streamed) AS dropped_rows,
       count(*) FILTER (is_streamed) AS output_rows,
       count(*) FILTER (NOT set_aside AND 'event_timestamp_not_future' IN failed) AS dropped_future,
       count(*) FILTER (NOT set_aside AND 'signal_strength_in_range' IN failed) AS dropped_signal,
       count(*) FILTER (NOT set_aside AND 'throughput_non_negative' IN failed) AS dropped_throughput
FROM judged
GROUP BY tenant_id
