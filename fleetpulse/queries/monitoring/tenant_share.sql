SELECT tenant_id,
       count(*) AS event_count,
       100 * count(*) / sum(count(*)) OVER () AS share_pct,
       share_pct > 50 AS is_noisy
FROM raw_telemetry
WHERE _ingest_timestamp > TIMESTAMP '2025-06-29 23:00:00'
GROUP BY tenant_id
