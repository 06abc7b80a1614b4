SELECT tenant_id, device_id, event_date, event_timestamp, firmware_version, device_model, geo_region
FROM silver
WHERE reboot_flag
