SELECT event_id, tenant_id, device_id, device_model, firmware_version, event_timestamp,
       signal_strength_dbm, throughput_mbps_down, throughput_mbps_up, connected_clients,
       cpu_utilization_pct, memory_utilization_pct, channel_utilization_pct_2g,
       channel_utilization_pct_5g, uptime_seconds, reboot_flag,
       CASE WHEN error_codes IS NOT NULL
            THEN coalesce(array_to_string(error_codes, ','), '') END AS error_codes,
       geo_region, _ingest_timestamp, _source_file, _ingest_date,
       array_to_string(failed, ',') AS _dq_failed_rules,
       TIMESTAMP '2025-06-30' AS _quarantined_at
FROM judged
WHERE NOT is_clean
