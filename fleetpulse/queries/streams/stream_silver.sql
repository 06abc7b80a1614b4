SELECT event_id, tenant_id, device_id, device_model, firmware_version, event_timestamp,
       signal_strength_dbm, throughput_mbps_down, throughput_mbps_up, connected_clients,
       cpu_utilization_pct, memory_utilization_pct, channel_utilization_pct_2g,
       channel_utilization_pct_5g, uptime_seconds, reboot_flag,
       CASE WHEN error_codes IS NOT NULL
            THEN coalesce(array_to_string(error_codes, ','), '') END AS error_codes,
       geo_region, _source_ingest_ts, _source_file, _ingest_date, event_date, event_hour,
       signal_quality_bucket, throughput_ratio, error_count, _processed_timestamp
FROM streamed
