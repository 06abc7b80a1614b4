WITH readings AS (
    SELECT * FROM snapshots
    WHERE in_silver
    QUALIFY recency = max(recency) OVER (PARTITION BY tenant_id, device_id, event_timestamp)
),
openings AS (
    SELECT * FROM readings
    QUALIFY row_hash IS DISTINCT FROM
        lag(row_hash) OVER (PARTITION BY tenant_id, device_id ORDER BY event_timestamp)
)
SELECT device_sk, device_id, tenant_id, device_model, firmware_version, geo_region,
       event_timestamp AS valid_from,
       lead(event_timestamp) OVER (PARTITION BY tenant_id, device_id ORDER BY event_timestamp)
           AS valid_to,
       valid_to IS NULL AS is_current,
       row_hash
FROM openings
