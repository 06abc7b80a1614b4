SELECT * EXCLUDE (arrived_at, line_text, landed_early)
         REPLACE (CASE WHEN error_codes IS NOT NULL
                       THEN coalesce(array_to_string(error_codes, ','), '') END AS error_codes)
FROM parsed
