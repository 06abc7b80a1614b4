SELECT tenant_id,
       count(*) AS event_count,
       count(DISTINCT device_id) AS unique_devices,
       min(event_timestamp) AS earliest_event,
       max(event_timestamp) AS latest_event,
       min(_ingest_timestamp) AS earliest_ingest,
       max(_ingest_timestamp) AS latest_ingest
FROM raw_telemetry
WHERE _ingest_timestamp >= TIMESTAMP '2025-06-29'
GROUP BY tenant_id
