WITH today AS (SELECT DISTINCT tenant_id, device_id, event_date::DATE AS day, true AS here FROM silver),
yesterday AS (SELECT tenant_id, device_id, day + 1 AS day, true AS was_here FROM today)
SELECT tenant_id, day::VARCHAR AS event_date,
       count(here) AS unique_devices,
       count(was_here) AS previous_devices,
       count(*) FILTER (was_here IS NULL) AS appeared_devices,
       count(*) FILTER (here IS NULL) AS missing_devices,
       appeared_devices - missing_devices AS device_change
FROM today FULL JOIN yesterday USING (tenant_id, device_id, day)
WHERE day BETWEEN DATE '2025-06-23' AND DATE '2025-06-29'
GROUP BY tenant_id, day
