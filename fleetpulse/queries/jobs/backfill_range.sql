WITH stale AS (
    SELECT * FROM judged
    WHERE is_clean AND _ingest_timestamp <= TIMESTAMP '2025-06-23'
    QUALIFY event_id IS NULL OR precedence = max(precedence) OVER (PARTITION BY tenant_id, event_id)
)
SELECT event_id, tenant_id, device_id, event_timestamp, event_date, throughput_mbps_down,
       health_score, _source_ingest_ts
FROM (SELECT * FROM silver WHERE event_date BETWEEN '2025-06-20' AND '2025-06-26'
      UNION ALL BY NAME
      SELECT * FROM stale WHERE event_date NOT BETWEEN '2025-06-20' AND '2025-06-26')
