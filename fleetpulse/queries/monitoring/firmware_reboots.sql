SELECT tenant_id, firmware_version,
       count(*) FILTER (reboot_flag) AS reboot_count,
       count(*) AS event_count,
       1000 * reboot_count / event_count AS reboots_per_1000_events
FROM silver
WHERE event_date >= '2025-05-31'
GROUP BY tenant_id, firmware_version
HAVING reboot_count > 0
