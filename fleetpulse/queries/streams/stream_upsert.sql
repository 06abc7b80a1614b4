SELECT event_id, tenant_id, device_id, event_timestamp, event_date, throughput_mbps_down,
       health_score, _source_ingest_ts
FROM silver
