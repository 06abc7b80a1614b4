WITH runs(run_no, run_time) AS (
    VALUES (1, TIMESTAMP '2025-06-09'), (2, TIMESTAMP '2025-06-16'), (3, TIMESTAMP '2025-06-23'),
           (4, TIMESTAMP '2025-06-30'), (5, TIMESTAMP '2025-07-01')
),
taken AS (
    SELECT run_no AS run, tenant_id, event_id, _ingest_timestamp,
           list_has_all(['event_timestamp_not_future'], failed)
               AND event_timestamp <= run_time + INTERVAL 5 MINUTE AS passes
    FROM judged ASOF JOIN runs ON _ingest_timestamp <= run_time
),
upserts AS (
    SELECT run, run > min(run) OVER (PARTITION BY tenant_id, event_id) AS is_update
    FROM (SELECT DISTINCT run, tenant_id, event_id FROM taken WHERE passes AND event_id IS NOT NULL)
    UNION ALL
    SELECT run, false FROM taken WHERE passes AND event_id IS NULL
)
SELECT run_no, run_time,
       (SELECT max(_ingest_timestamp) FROM taken WHERE run < run_no) AS high_water_mark,
       (SELECT count(*) FROM taken WHERE run = run_no) AS rows_read,
       (SELECT count(*) FROM taken WHERE run = run_no AND NOT passes) AS rows_quarantined,
       (SELECT count(*) FROM upserts WHERE run = run_no AND NOT is_update) AS rows_inserted,
       (SELECT count(*) FROM upserts WHERE run = run_no AND is_update) AS rows_updated,
       (SELECT count(*) FROM upserts WHERE run <= run_no AND NOT is_update) AS silver_rows
FROM runs
