WITH sides AS (
    SELECT 'stored' AS side, * FROM judged
    WHERE is_clean AND _ingest_timestamp <= TIMESTAMP '2025-06-29'
    QUALIFY event_id IS NULL OR precedence = max(precedence) OVER (PARTITION BY tenant_id, event_id)
    UNION ALL BY NAME
    SELECT 'expected' AS side, * FROM silver
),
device_hours AS (
    SELECT side, event_date, tenant_id, event_hour, device_id, avg(health_score) AS score FROM sides GROUP BY ALL
),
-- Of each gold row, the figures that the loss of an event can change.
gold_rows AS (
    SELECT 'device_health_daily' AS table_name, side, event_date, tenant_id, (device_id, count(*))::VARCHAR AS figures
    FROM sides GROUP BY side, event_date, tenant_id, device_id
    UNION ALL
    SELECT 'tenant_sla_hourly', side, event_date, tenant_id, (event_hour, count(*), round(avg(score), 7))::VARCHAR
    FROM device_hours GROUP BY side, event_date, tenant_id, event_hour
    UNION ALL
    SELECT 'reboot_events', side, event_date, tenant_id, device_id FROM sides WHERE reboot_flag
    UNION ALL
    SELECT 'network_performance_daily', side, event_date, tenant_id,
           (count(DISTINCT device_id), round(avg(signal_strength_dbm), 7),
            count(*) FILTER (signal_quality_bucket IN ('EXCELLENT', 'POOR')))::VARCHAR
    FROM sides GROUP BY side, event_date, tenant_id
),
compared AS (
    SELECT table_name, event_date, tenant_id,
           count(*) FILTER (side = 'expected') AS expected_rows, count(*) FILTER (side = 'stored') AS stored_rows,
           list(figures ORDER BY figures) FILTER (side = 'expected')
               <> list(figures ORDER BY figures) FILTER (side = 'stored') AS differs
    FROM gold_rows
    GROUP BY ALL
)
SELECT table_name, event_date, tenant_id, expected_rows, stored_rows,
       CASE WHEN stored_rows = 0 THEN 'missing' WHEN expected_rows = 0 THEN 'orphaned'
            WHEN expected_rows <> stored_rows THEN 'miscounted'
            WHEN newest > TIMESTAMP '2025-06-29' THEN 'outdated' WHEN differs THEN 'different' END AS finding
FROM compared
LEFT JOIN (SELECT event_date, tenant_id, max(_ingest_timestamp) AS newest FROM silver GROUP BY ALL)
    USING (event_date, tenant_id)
WHERE finding IS NOT NULL
