SELECT layer, tenant_id,
       count(*) AS runs,
       count(*) FILTER (status = 'SUCCESS') AS succeeded_runs,
       count(*) FILTER (status = 'FAILED') AS failed_runs,
       count(*) FILTER (status = 'STARTED' AND started_at < TIMESTAMP '2025-06-29 23:00:00')
           AS stuck_runs,
       coalesce(sum(row_count) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_written,
       avg(duration_ms) FILTER (status = 'SUCCESS') AS avg_duration_ms,
       max(completed_at) FILTER (status = 'SUCCESS') AS last_success_at,
       last_success_at IS NULL OR last_success_at < TIMESTAMP '2025-06-29' AS is_stale
FROM (SELECT DISTINCT * FROM batch_control)
GROUP BY layer, tenant_id
