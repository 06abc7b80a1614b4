SELECT tenant_id, device_id,
       max(event_timestamp) AS latest_event_ts,
       last(device_model ORDER BY event_timestamp, event_id NULLS FIRST, device_model)
           FILTER (device_model IS NOT NULL) AS device_model,
       last(firmware_version ORDER BY event_timestamp, event_id NULLS FIRST, firmware_version)
           FILTER (firmware_version IS NOT NULL) AS firmware_version,
       last(geo_region ORDER BY event_timestamp, event_id NULLS FIRST, geo_region)
           FILTER (geo_region IS NOT NULL) AS geo_region
FROM streamed
GROUP BY tenant_id, device_id
