SELECT reader_group,
       count(DISTINCT s.tenant_id) AS visible_tenants,
       count(DISTINCT (s.tenant_id, device_id)) FILTER (device_id IS NOT NULL) AS visible_devices,
       count(s.tenant_id) AS visible_events,
       max(event_timestamp) AS latest_event
FROM (SELECT DISTINCT * FROM tenant_grants) g
LEFT JOIN silver s ON s.tenant_id = g.tenant_id
GROUP BY reader_group
