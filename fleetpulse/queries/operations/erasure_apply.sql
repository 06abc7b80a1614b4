WITH stored AS (
    SELECT 'bronze' AS table_name, tenant_id, device_id FROM judged
    UNION ALL SELECT 'quarantine', tenant_id, device_id FROM judged WHERE NOT is_clean
    UNION ALL SELECT 'silver', tenant_id, device_id FROM silver
    UNION ALL SELECT 'device_dim', tenant_id, device_id FROM device_dim
    UNION ALL SELECT 'device_health_daily', tenant_id, device_id FROM device_days
)
SELECT table_name, tenant_id,
       count(*) AS rows_before,
       count(*) FILTER (erased) AS rows_erased,
       count(*) FILTER (NOT erased) AS rows_after
FROM (SELECT *, EXISTS (SELECT * FROM erasure_requests r
                        WHERE r.tenant_id = s.tenant_id
                          AND (r.device_id IS NULL OR r.device_id = s.device_id)) AS erased
      FROM stored s)
GROUP BY ALL
