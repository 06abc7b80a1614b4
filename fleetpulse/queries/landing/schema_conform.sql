SELECT column_name,
       column_name IN ('event_id', 'tenant_id', 'device_id', 'event_timestamp') AS is_required,
       count(*) FILTER (kind <> 'NULL' AND fits) AS valid_count,
       (SELECT count(doc) FROM json_lines) - count(*) FILTER (kind <> 'NULL') AS missing_count,
       count(*) FILTER (kind <> 'NULL' AND NOT fits) AS misfit_count,
       misfit_count = 0
           AND (NOT is_required OR valid_count = (SELECT count(doc) FROM json_lines)) AS conforms
FROM (DESCRIBE raw_telemetry)
LEFT JOIN json_members ON name = column_name
WHERE NOT starts_with(column_name, '_')
GROUP BY column_name
