WITH restored AS (
    SELECT event_date, tenant_id, precedence, true AS is_after FROM judged
    WHERE is_clean AND _ingest_timestamp <= TIMESTAMP '2025-06-23'
    QUALIFY event_id IS NULL OR precedence = max(precedence) OVER (PARTITION BY tenant_id, event_id)
)
SELECT event_date, tenant_id,
       count(is_before) AS rows_before,
       count(*) FILTER (is_after IS NULL) AS rows_removed,
       count(*) FILTER (is_before IS NULL) AS rows_restored,
       count(is_after) AS rows_after,
       rows_after AS gold_events
FROM (SELECT event_date, tenant_id, precedence, true AS is_before FROM silver)
FULL JOIN restored USING (event_date, tenant_id, precedence)
GROUP BY event_date, tenant_id
