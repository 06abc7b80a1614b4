SELECT event_id, tenant_id, device_id, event_timestamp, firmware_version, signal_strength_dbm,
       throughput_mbps_down, throughput_mbps_up, _ingest_timestamp, _source_file, deliveries
FROM silver
