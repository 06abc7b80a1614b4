SELECT (row_number() OVER (ORDER BY event_date, event_hour))::INTEGER AS row_no, *
FROM sla_hours
WHERE tenant_id = 'isp_01' AND event_date >= '2025-05-31'
