SELECT tenant_id, event_id, _ingest_timestamp, device_id, event_timestamp, throughput_mbps_down
FROM judged
WHERE is_clean AND event_id IS NOT NULL
QUALIFY precedence = min(precedence) OVER (PARTITION BY tenant_id, event_id)
