WITH missed AS (
    SELECT *, event_date::TIMESTAMP + to_hours(event_hour) AS start FROM sla_hours WHERE healthy_device_pct < 50
),
openings AS (
    SELECT *, start - lag(start) OVER (PARTITION BY tenant_id ORDER BY start)
                  IS DISTINCT FROM INTERVAL 1 HOUR AS opens
    FROM missed
)
SELECT tenant_id, min(start) AS breach_start, max(start) + INTERVAL 1 HOUR AS breach_end,
       count(*) AS breach_hours, min(healthy_device_pct) AS worst_healthy_pct,
       sum(active_devices - healthy_devices)::BIGINT AS unhealthy_device_hours
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY tenant_id ORDER BY start) AS run FROM openings)
GROUP BY tenant_id, run
