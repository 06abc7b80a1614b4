WITH stored AS (
    SELECT 'bronze' AS table_name, tenant_id, coalesce(retention_days, 90) AS retention_days,
           _ingest_timestamp
    FROM judged LEFT JOIN tenants USING (tenant_id)
    UNION ALL
    SELECT 'quarantine', tenant_id, 180, _ingest_timestamp FROM judged WHERE NOT is_clean
)
SELECT table_name, tenant_id, retention_days,
       count(*) AS rows_before,
       count(*) FILTER (age > retention_days) AS rows_expired,
       count(*) FILTER (age <= retention_days) AS rows_kept,
       min(_ingest_timestamp) FILTER (age <= retention_days) AS oldest_kept_ingest
FROM (SELECT *, DATE '2025-06-30' - _ingest_timestamp::DATE AS age FROM stored)
GROUP BY ALL
