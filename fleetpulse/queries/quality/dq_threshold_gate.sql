SELECT _ingest_date, tenant_id,
       count(*) AS total_rows,
       count(*) FILTER ('device_id_not_null' IN failed) / total_rows AS null_device_rate,
       count(*) FILTER ('signal_strength_in_range' IN failed) / total_rows AS invalid_signal_rate,
       count(*) FILTER ('event_timestamp_not_future' IN failed) / total_rows
           AS future_timestamp_rate,
       (null_device_rate > 0.01)::INTEGER + (invalid_signal_rate > 0.05)::INTEGER
           + (future_timestamp_rate > 0)::INTEGER AS breached_limits,
       breached_limits = 0 AS passed
FROM judged
GROUP BY _ingest_date, tenant_id
