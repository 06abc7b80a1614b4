WITH RECURSIVE reboots AS (
    SELECT tenant_id, device_id, geo_region, date_trunc('minute', event_timestamp) AS moment
    FROM silver
    WHERE reboot_flag
),
links AS (
    SELECT DISTINCT tenant_id, a.device_id AS reached, b.device_id AS neighbour
    FROM reboots a JOIN reboots b USING (tenant_id, geo_region, moment)
),
closure AS (
    SELECT tenant_id, device_id, device_id AS reached FROM reboots
    UNION
    SELECT tenant_id, device_id, neighbour FROM closure JOIN links USING (tenant_id, reached)
)
SELECT *
FROM (SELECT tenant_id, device_id, min(reached) AS group_id, count(*) AS group_size
      FROM closure
      GROUP BY ALL)
JOIN (SELECT tenant_id, device_id, count(*) AS reboot_count FROM reboots GROUP BY ALL)
USING (tenant_id, device_id)
