SELECT tenant_id,
       count(*) FILTER (is_clean) AS silver_rows,
       count(*) FILTER (NOT is_clean) AS quarantined_rows,
       (200000 * quarantined_rows + count(*)) // (2 * count(*)) / 1000 AS quarantine_pct
FROM (SELECT * FROM silver UNION ALL BY NAME SELECT * FROM judged WHERE NOT is_clean)
WHERE _ingest_timestamp >= TIMESTAMP '2025-06-23'
GROUP BY tenant_id
HAVING silver_rows > 0
