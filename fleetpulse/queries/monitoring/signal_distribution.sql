SELECT tenant_id, signal_quality_bucket, count(*) AS event_count
FROM silver
WHERE event_date >= '2025-06-23'
GROUP BY ALL
