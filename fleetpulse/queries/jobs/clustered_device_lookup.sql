SELECT event_id, tenant_id, device_id, event_timestamp, firmware_version, signal_strength_dbm,
       throughput_mbps_down, health_score, reboot_flag, error_count
FROM silver
WHERE tenant_id = 'isp_01' AND device_id = 'gw-00000000'
  AND event_date BETWEEN '2025-06-23' AND '2025-06-29'
