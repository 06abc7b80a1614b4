WITH readings AS (
    SELECT tenant_id, device_id, event_timestamp, min(health_score) AS score,
           event_timestamp - INTERVAL 5 MINUTE
               > lag(event_timestamp) OVER (PARTITION BY tenant_id, device_id ORDER BY event_timestamp)
               AS after_gap
    FROM judged
    WHERE is_clean AND health_score < 70
    GROUP BY tenant_id, device_id, event_timestamp
)
SELECT tenant_id, device_id,
       min(event_timestamp) AS episode_start,
       max(event_timestamp) AS episode_end,
       count(*) AS reading_count,
       min(score) AS min_health_score
FROM (SELECT *, count(*) FILTER (after_gap)
                    OVER (PARTITION BY tenant_id, device_id ORDER BY event_timestamp) AS episode
      FROM readings)
GROUP BY tenant_id, device_id, episode
HAVING reading_count >= 3
