-- Without _source_file, which depends on where the files were landed.
SELECT * EXCLUDE (file_path, line_no, arrived_at, line_text, landed_early, parse_status)
         REPLACE (CASE WHEN error_codes IS NOT NULL
                       THEN coalesce(array_to_string(error_codes, ','), '') END AS error_codes),
       CASE WHEN landed_early THEN TIMESTAMP '2025-06-29' ELSE TIMESTAMP '2025-06-30' END
           AS _ingest_timestamp,
       strftime(_ingest_timestamp, '%Y-%m-%d') AS _ingest_date
FROM parsed
