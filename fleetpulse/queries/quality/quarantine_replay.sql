SELECT event_id, tenant_id, device_id, event_timestamp, _ingest_timestamp,
       string_agg(rule_name, ',' ORDER BY place) AS first_failed_rules,
       coalesce(array_to_string(failed, ','), '') AS failed_rules,
       is_clean AS released
FROM judged
JOIN rules ON CASE WHEN rule_name = 'event_timestamp_not_future'
                   THEN event_timestamp > _ingest_timestamp + INTERVAL 5 MINUTE
                   ELSE rule_name IN failed END
GROUP BY precedence, event_id, tenant_id, device_id, event_timestamp, _ingest_timestamp, failed,
         is_clean
