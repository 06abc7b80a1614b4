SELECT event_id, tenant_id, device_id, event_timestamp,
       dim_valid_from, dim_device_model, dim_firmware_version, dim_geo_region
FROM at_event_time
