SELECT strftime(_ingest_timestamp, '%Y-%m-%d') AS quarantine_date, tenant_id,
       count(*) AS quarantined_rows
FROM judged
WHERE NOT is_clean AND _ingest_timestamp >= TIMESTAMP '2025-06-23'
GROUP BY ALL
