SELECT * FROM sla_hours
