SELECT tenant_id, tenant_name, sla_minutes, latest_event,
       (epoch_us(TIMESTAMP '2025-06-30') - epoch_us(latest_event)) // 1000000 AS staleness_sec,
       CASE WHEN sla_minutes IS NOT NULL
            THEN coalesce(staleness_sec <= 60 * sla_minutes::BIGINT, false) END AS within_sla
FROM tenants
LEFT JOIN (SELECT tenant_id, max(event_timestamp) AS latest_event
           FROM judged
           WHERE is_clean AND event_timestamp <= TIMESTAMP '2025-06-30'
           GROUP BY tenant_id) USING (tenant_id)
