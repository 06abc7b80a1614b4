SELECT batch_id, layer,
       count(DISTINCT started_at) AS attempts,
       bool_or(status = 'SUCCESS') AS is_processed,
       last(status ORDER BY started_at, status) AS latest_status,
       min(started_at) AS first_started_at,
       max(started_at) AS last_started_at,
       min(completed_at) FILTER (status = 'SUCCESS') AS first_success_at
FROM batch_control
GROUP BY ALL
