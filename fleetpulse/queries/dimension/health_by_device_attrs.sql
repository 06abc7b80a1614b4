SELECT dim_valid_from IS NOT NULL AS matched, dim_device_model, dim_firmware_version, dim_geo_region,
       count(*) AS event_count,
       count(DISTINCT (tenant_id, device_id)) AS device_count,
       avg(health_score) AS avg_health_score,
       avg(throughput_mbps_down) AS avg_throughput_down_mbps,
       count(*) FILTER (reboot_flag) AS reboot_count,
       sum(error_count)::BIGINT AS total_errors
FROM at_event_time
GROUP BY ALL
