SELECT event_id, tenant_id, device_id, event_timestamp,
       signal_score, cpu_score, memory_score, ratio_score, health_score
FROM silver
