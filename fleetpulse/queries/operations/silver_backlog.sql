SELECT tenant_id, processed_until,
       count(*) FILTER (pending) AS pending_rows,
       count(DISTINCT _ingest_timestamp) FILTER (pending) AS pending_batches,
       min(_ingest_timestamp) FILTER (pending) AS oldest_pending_ingest
FROM (SELECT *, processed_until IS NULL OR _ingest_timestamp > processed_until AS pending
      FROM (SELECT *, (SELECT max(started_at) FROM batch_control c
                       WHERE layer = 'silver' AND status = 'SUCCESS'
                         AND (c.tenant_id IS NULL OR c.tenant_id = r.tenant_id)) AS processed_until
            FROM raw_telemetry r))
GROUP BY ALL
