SELECT tenant_id, device_id, event_timestamp AS last_seen,
       date_sub('second', event_timestamp, TIMESTAMP '2025-06-30') AS silent_sec,
       health_score AS last_health_score, firmware_version AS last_firmware_version,
       count(*) OVER device AS event_count
FROM silver
WINDOW device AS (PARTITION BY tenant_id, device_id)
QUALIFY silent_sec > 48 * 3600 AND 1 = row_number() OVER (
    device ORDER BY event_timestamp DESC, health_score DESC, firmware_version DESC NULLS LAST)
