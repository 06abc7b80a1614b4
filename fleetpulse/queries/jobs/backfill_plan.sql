SELECT day AS event_date,
       (SELECT count(*) FROM judged j WHERE j.event_date = day) AS bronze_rows,
       (SELECT count(*) FROM judged j WHERE j.event_date = day AND NOT is_clean) AS rejected_rows,
       (SELECT count(*) FROM silver s WHERE s.event_date = day) AS silver_rows,
       (SELECT count(DISTINCT tenant_id) FROM silver s WHERE s.event_date = day) AS tenant_partitions
FROM (SELECT (DATE '2025-06-01' + range::INTEGER)::VARCHAR AS day FROM range(26))
