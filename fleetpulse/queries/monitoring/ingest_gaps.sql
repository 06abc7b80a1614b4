WITH batches AS (SELECT tenant_id, _ingest_timestamp AS moment, count(*) AS size FROM raw_telemetry GROUP BY ALL)
SELECT a.tenant_id, a.moment AS gap_start, min(b.moment) AS gap_end,
       arg_min(b.size, b.moment) AS rows_after,
       date_sub('second', gap_start, coalesce(gap_end, TIMESTAMP '2025-06-30')) AS gap_sec
FROM batches a
LEFT JOIN batches b ON b.tenant_id IS NOT DISTINCT FROM a.tenant_id AND b.moment > a.moment
GROUP BY a.tenant_id, a.moment
HAVING gap_sec > 3 * 3600
