WITH readings AS (
    SELECT tenant_id, device_id, event_timestamp,
           min(uptime_seconds) FILTER (uptime_seconds >= 0) AS uptime,
           count(*) FILTER (reboot_flag) AS flags,
           lag(event_timestamp) OVER (PARTITION BY tenant_id, device_id ORDER BY event_timestamp)
               AS previous_reading_at
    FROM silver
    GROUP BY tenant_id, device_id, event_timestamp
)
SELECT tenant_id, device_id, previous_reading_at,
       event_timestamp - to_seconds(uptime) AS restarted_at, event_timestamp AS noticed_at
FROM readings
WHERE flags = 0 AND uptime < date_sub('second', previous_reading_at, event_timestamp)
