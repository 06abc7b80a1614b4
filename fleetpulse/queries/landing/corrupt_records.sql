SELECT file_path, line_no, arrived_at, parse_status AS reason, line_text
FROM parsed
WHERE parse_status <> 'ok'
