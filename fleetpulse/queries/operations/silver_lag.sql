WITH processed AS (
    SELECT b.tenant_id, _ingest_timestamp, min(completed_at) AS processed_at
    FROM (SELECT DISTINCT tenant_id, _ingest_timestamp FROM silver) b
    JOIN batch_control r
      ON started_at >= _ingest_timestamp AND coalesce(r.tenant_id, b.tenant_id) = b.tenant_id
    WHERE layer = 'silver' AND status = 'SUCCESS'
    GROUP BY ALL
),
lags AS (
    SELECT *, floor((epoch_us(processed_at) - epoch_us(_ingest_timestamp)) / 1e6)::BIGINT AS lag_sec
    FROM silver LEFT JOIN processed USING (tenant_id, _ingest_timestamp)
)
SELECT tenant_id, strftime(_ingest_timestamp, '%Y-%m-%d') AS ingest_date,
       count(lag_sec) AS processed_events,
       count(*) FILTER (lag_sec IS NULL) AS pending_events,
       count(*) FILTER (processed_at < event_timestamp + INTERVAL 1 HOUR) AS within_hour_events,
       quantile_disc(lag_sec, 0.5) AS p50_lag_sec,
       quantile_disc(lag_sec, 0.95) AS p95_lag_sec,
       max(lag_sec) AS max_lag_sec
FROM lags
GROUP BY ALL
