WITH target AS (
    SELECT * FROM judged
    WHERE is_clean AND _ingest_timestamp <= TIMESTAMP '2025-06-23'
    QUALIFY precedence = max(precedence) OVER (PARTITION BY tenant_id, event_id)
),
source AS (SELECT * FROM silver WHERE _ingest_timestamp > TIMESTAMP '2025-06-23')
SELECT change_type, event_id, tenant_id, device_id, event_timestamp, event_date,
       throughput_mbps_down, health_score, _source_ingest_ts
FROM (
    SELECT 'insert' AS change_type, * FROM source ANTI JOIN target USING (tenant_id, event_id)
    UNION ALL BY NAME
    SELECT 'update_preimage' AS change_type, * FROM target SEMI JOIN source USING (tenant_id, event_id)
    UNION ALL BY NAME
    SELECT 'update_postimage' AS change_type, * FROM source SEMI JOIN target USING (tenant_id, event_id)
)
