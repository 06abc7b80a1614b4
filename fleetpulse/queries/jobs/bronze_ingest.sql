-- Without _source_file, which depends on where the files were landed.
SELECT * EXCLUDE (file_path, line_no, arrived_at, line_text, landed_early, parse_status)
         REPLACE (CASE WHEN error_codes IS NOT NULL
                       THEN coalesce(array_to_string(error_codes, ','), '') END AS error_codes),
       TIMESTAMP '2025-06-30' AS _ingest_timestamp,
       '2025-06-30' AS _ingest_date
FROM parsed
