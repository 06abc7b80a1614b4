SELECT file_path, folder_tenant, folder_date,
       count(*) AS row_count,
       count(*) FILTER (tenant_id <> folder_tenant) AS foreign_tenant_rows,
       count(*) FILTER (strftime(event_timestamp, '%Y-%m-%d') <> folder_date) AS other_date_rows
FROM (SELECT *,
             string_split(string_split(file_path, 'tenant_id=')[2], '/')[1] AS folder_tenant,
             string_split(string_split(file_path, 'event_date=')[2], '/')[1] AS folder_date
      FROM parsed)
GROUP BY ALL
HAVING foreign_tenant_rows > 0 OR other_date_rows > 0
