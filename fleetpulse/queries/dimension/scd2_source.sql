SELECT device_sk, device_id, tenant_id, device_model, firmware_version, geo_region,
       event_timestamp AS valid_from, NULL::TIMESTAMP AS valid_to, true AS is_current, row_hash
FROM snapshots
WHERE in_silver
QUALIFY recency = max(recency) OVER (PARTITION BY tenant_id, device_id)
