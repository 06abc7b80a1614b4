WITH rebuilt AS (
    SELECT * FROM judged
    WHERE list_has_all(['connected_clients_non_negative'], failed)
      AND NOT list_contains(warned, 'cpu_pct_in_range')
      AND (throughput_mbps_down > 1000) IS NOT TRUE
    QUALIFY event_id IS NULL OR precedence = max(precedence) OVER (PARTITION BY tenant_id, event_id)
)
SELECT tenant_id, device_id, event_date,
       coalesce(event_count, 0) AS events_before, coalesce(events, 0) AS events_after,
       avg_health_score AS avg_health_before, health AS avg_health_after
FROM device_days
FULL JOIN (SELECT tenant_id, device_id, event_date, count(*) AS events, avg(health_score) AS health
           FROM rebuilt GROUP BY ALL) USING (tenant_id, device_id, event_date)
