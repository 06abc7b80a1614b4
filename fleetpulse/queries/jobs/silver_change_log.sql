-- Each delivery has a `precedence` of its own, so a state of silver is a set of those.
WITH loaded AS (
    SELECT version, precedence, event_date
    FROM judged, (VALUES (1, TIMESTAMP '2025-06-16'), (2, TIMESTAMP '2025-06-23')) runs(version, seen_until)
    WHERE is_clean AND _ingest_timestamp <= seen_until
    QUALIFY event_id IS NULL OR precedence = max(precedence) OVER (PARTITION BY version, tenant_id, event_id)
),
states AS (
    SELECT version, precedence FROM loaded
    UNION ALL SELECT 3, precedence FROM loaded WHERE version = 2 AND event_date NOT BETWEEN '2025-06-20' AND '2025-06-26'
    UNION ALL SELECT 3, precedence FROM silver WHERE event_date BETWEEN '2025-06-20' AND '2025-06-26'
    UNION ALL SELECT 4, precedence FROM silver
    UNION ALL SELECT 5, precedence FROM silver WHERE event_date >= '2024-06-30'
),
earlier AS (SELECT version + 1 AS version, precedence FROM states WHERE version < 5),
changes AS (
    SELECT *, true AS is_added FROM (FROM states EXCEPT FROM earlier)
    UNION ALL SELECT *, false FROM (FROM earlier EXCEPT FROM states)
)
SELECT version,
       CASE WHEN count(event_id) FILTER (is_added) OVER event = 1 AND count(event_id) FILTER (NOT is_added) OVER event = 1
            THEN if(is_added, 'update_postimage', 'update_preimage')
            ELSE if(is_added, 'insert', 'delete') END AS change_type,
       event_id, tenant_id, device_id, event_timestamp, event_date, throughput_mbps_down, health_score,
       _source_ingest_ts
FROM changes JOIN judged USING (precedence)
WINDOW event AS (PARTITION BY version, tenant_id, event_id)
