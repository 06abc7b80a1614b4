SELECT event_id, tenant_id, device_id, event_timestamp, event_date, event_hour,
       signal_strength_dbm, signal_quality_bucket, throughput_ratio, error_count
FROM silver
