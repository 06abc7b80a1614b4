SELECT file_path, line_count, arrived_at,
       count(DISTINCT started_at) AS attempts,
       max(started_at) AS last_attempt_at
FROM (SELECT file_path, count(*) AS line_count, max(arrived_at) AS arrived_at
      FROM landing_lines
      GROUP BY file_path)
LEFT JOIN batch_control ON batch_id = file_path AND layer = 'bronze'
GROUP BY ALL
HAVING count(*) FILTER (status = 'SUCCESS') = 0
