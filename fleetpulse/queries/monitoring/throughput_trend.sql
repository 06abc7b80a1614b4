SELECT event_date, active_devices, throughput_down_p50_mbps, throughput_down_p95_mbps,
       throughput_down_p99_mbps, avg_signal_dbm
FROM network_days
WHERE tenant_id = 'isp_01' AND event_date >= '2025-05-31'
