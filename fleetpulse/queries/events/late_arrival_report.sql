SELECT tenant_id, event_date,
       count(*) AS delivered_rows,
       count(*) FILTER (days_late > 0) AS late_rows,
       count(*) FILTER (days_late > 0 AND NOT is_repeat) AS late_first_deliveries,
       count(*) FILTER (days_late > 0 AND is_repeat) AS late_redeliveries,
       max(days_late)::INTEGER AS max_days_late,
       max(_ingest_timestamp) AS last_ingest
FROM (SELECT *,
             _ingest_timestamp::DATE - event_timestamp::DATE AS days_late,
             event_id IS NOT NULL AND _ingest_timestamp
                 > min(_ingest_timestamp) OVER (PARTITION BY tenant_id, event_id) AS is_repeat
      FROM judged
      WHERE is_clean)
GROUP BY ALL
HAVING late_rows > 0
