WITH arrived AS (SELECT * FROM silver WHERE _ingest_timestamp > TIMESTAMP '2025-06-29'),
former AS (
    SELECT * FROM judged
    WHERE is_clean AND _ingest_timestamp <= TIMESTAMP '2025-06-29'
    QUALIFY precedence = max(precedence) OVER (PARTITION BY tenant_id, event_id)
),
touched AS (
    SELECT event_date, tenant_id FROM arrived
    UNION
    SELECT event_date, tenant_id FROM former SEMI JOIN arrived USING (tenant_id, event_id)
)
SELECT s.*, t.tenant_id IS NOT NULL AS refreshed
FROM sla_hours s
LEFT JOIN touched t ON t.event_date = s.event_date AND t.tenant_id = s.tenant_id
