SELECT count(*) FILTER (device_id IS NULL) AS null_device_id,
       count(*) FILTER ('event_timestamp_not_future' IN failed) AS future_timestamp,
       count(*) FILTER ('signal_strength_in_range' IN failed) AS signal_out_of_range,
       count(*) FILTER (throughput_mbps_down < 0) AS negative_throughput
FROM judged
WHERE _ingest_timestamp >= TIMESTAMP '2025-06-29'
