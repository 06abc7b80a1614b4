WITH changes AS (
    SELECT tenant_id, device_id, valid_from, max(firmware_version) AS to_firmware,
           lag(max(firmware_version)) OVER (PARTITION BY tenant_id, device_id ORDER BY valid_from)
               AS from_firmware
    FROM device_dim
    GROUP BY tenant_id, device_id, valid_from
    QUALIFY from_firmware <> to_firmware
),
windows AS (
    SELECT tenant_id, device_id, valid_from, from_firmware, to_firmware,
           count(*) FILTER (event_timestamp < valid_from) AS events_before,
           count(*) FILTER (event_timestamp >= valid_from) AS events_after,
           count(*) FILTER (event_timestamp < valid_from AND reboot_flag) AS reboots_before,
           count(*) FILTER (event_timestamp >= valid_from AND reboot_flag) AS reboots_after,
           avg(health_score) FILTER (event_timestamp < valid_from) AS health_before,
           avg(health_score) FILTER (event_timestamp >= valid_from) AS health_after
    FROM changes JOIN silver USING (tenant_id, device_id)
    WHERE event_timestamp >= valid_from - INTERVAL 72 HOUR
      AND event_timestamp < valid_from + INTERVAL 72 HOUR
    GROUP BY ALL
)
SELECT from_firmware, to_firmware,
       count(*) AS change_count,
       sum(events_before)::BIGINT AS events_before,
       sum(events_after)::BIGINT AS events_after,
       sum(reboots_before)::BIGINT AS reboots_before,
       sum(reboots_after)::BIGINT AS reboots_after,
       avg(health_before) AS avg_health_before,
       avg(health_after) AS avg_health_after
FROM windows
WHERE events_before > 0 AND events_after > 0
GROUP BY from_firmware, to_firmware
