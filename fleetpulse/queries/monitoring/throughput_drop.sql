SELECT a.tenant_id, a.device_id, a.event_date, a.avg_throughput_down_mbps,
       count(b.avg_throughput_down_mbps)::INTEGER AS baseline_days,
       avg(b.avg_throughput_down_mbps) AS baseline_mbps,
       a.avg_throughput_down_mbps / nullif(baseline_mbps, 0) AS baseline_ratio,
       coalesce(baseline_days >= 3 AND baseline_ratio < 0.5, false) AS is_drop
FROM device_days a
LEFT JOIN device_days b ON b.tenant_id = a.tenant_id AND b.device_id = a.device_id
                       AND a.event_date::DATE - b.event_date::DATE BETWEEN 1 AND 7
WHERE a.avg_throughput_down_mbps IS NOT NULL
GROUP BY a.tenant_id, a.device_id, a.event_date, a.avg_throughput_down_mbps
