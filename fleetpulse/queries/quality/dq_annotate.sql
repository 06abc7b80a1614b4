SELECT event_id, tenant_id, device_id, event_timestamp, _ingest_timestamp,
       coalesce(array_to_string(failed, ','), '') AS failed_rules,
       coalesce(array_to_string(warned, ','), '') AS warned_rules,
       is_clean
FROM judged
