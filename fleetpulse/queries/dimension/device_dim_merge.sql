WITH latest AS (
    SELECT * FROM snapshots
    WHERE in_silver AND _ingest_timestamp > TIMESTAMP '2025-06-23'
    QUALIFY recency = max(recency) OVER (PARTITION BY tenant_id, device_id)
),
accepted AS (
    SELECT s.* FROM latest s
    ANTI JOIN device_dim d ON d.tenant_id = s.tenant_id AND d.device_id = s.device_id
                          AND d.is_current AND d.valid_from >= s.event_timestamp
)
SELECT d.* REPLACE (coalesce(s.event_timestamp, d.valid_to) AS valid_to,
                    d.is_current AND s.event_timestamp IS NULL AS is_current)
FROM device_dim d
LEFT JOIN accepted s ON d.tenant_id = s.tenant_id AND d.device_id = s.device_id
                    AND d.is_current AND d.row_hash <> s.row_hash
UNION ALL
SELECT device_sk, device_id, tenant_id, device_model, firmware_version, geo_region,
       event_timestamp, NULL, true, row_hash
FROM accepted s
ANTI JOIN device_dim d ON d.tenant_id = s.tenant_id AND d.device_id = s.device_id
                      AND d.is_current AND d.row_hash = s.row_hash
