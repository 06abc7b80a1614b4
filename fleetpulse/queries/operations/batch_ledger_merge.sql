SELECT c.batch_id, c.layer, c.tenant_id,
       coalesce(o.status, c.status) AS status,
       CASE WHEN o.status = 'SUCCESS' THEN o.row_count ELSE c.row_count END AS row_count,
       c.started_at,
       coalesce(o.completed_at, c.completed_at) AS completed_at,
       coalesce((epoch_us(o.completed_at) - epoch_us(c.started_at)) // 1000, c.duration_ms)
           AS duration_ms,
       CASE WHEN o.status = 'FAILED' THEN left(o.error_message, 1000) ELSE c.error_message END
           AS error_message
FROM (SELECT *, row_number() OVER () AS n FROM batch_control) c
LEFT JOIN batch_outcomes o
  ON o.batch_id = c.batch_id AND o.layer = c.layer AND o.completed_at >= c.started_at
 AND c.status = 'STARTED' AND o.status IN ('SUCCESS', 'FAILED')
QUALIFY 1 = row_number() OVER (PARTITION BY n ORDER BY o.completed_at, o.status DESC,
                               o.row_count DESC NULLS LAST, o.error_message DESC NULLS LAST)
