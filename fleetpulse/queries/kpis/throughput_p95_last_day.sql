SELECT tenant_id,
       count(*) AS event_count,
       count(throughput_mbps_down) AS value_count,
       quantile_disc(throughput_mbps_down, 0.95) AS throughput_down_p95_mbps
FROM silver
WHERE event_timestamp >= TIMESTAMP '2025-06-29'
GROUP BY tenant_id
