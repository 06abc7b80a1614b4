SELECT tenant_id,
       avg(seconds) AS avg_lag_sec,
       quantile_disc(seconds, 0.5) AS p50_lag_sec,
       quantile_disc(seconds, 0.95) AS p95_lag_sec,
       quantile_disc(seconds, 0.99) AS p99_lag_sec,
       max(seconds) AS max_lag_sec
FROM (SELECT *, (floor(epoch(_ingest_timestamp)) - floor(epoch(event_timestamp)))::BIGINT AS seconds
      FROM raw_telemetry
      WHERE _ingest_timestamp >= TIMESTAMP '2025-06-29')
GROUP BY tenant_id
