SELECT event_id, tenant_id, device_id, device_model, firmware_version, event_timestamp, event_date,
       event_hour, signal_strength_dbm, signal_quality_bucket, throughput_mbps_down,
       throughput_mbps_up, throughput_ratio, connected_clients, cpu_utilization_pct,
       memory_utilization_pct, health_score, reboot_flag, error_count, geo_region,
       _source_ingest_ts, _processed_timestamp
FROM silver
