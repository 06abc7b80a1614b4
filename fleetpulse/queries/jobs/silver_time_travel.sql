SELECT event_id, tenant_id, device_id, event_timestamp, event_date,
       throughput_mbps_down, health_score, _source_ingest_ts
FROM judged
WHERE is_clean AND _ingest_timestamp <= TIMESTAMP '2025-06-29'
QUALIFY event_id IS NULL OR precedence = max(precedence) OVER (PARTITION BY tenant_id, event_id)
