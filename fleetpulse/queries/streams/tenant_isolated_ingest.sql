SELECT CASE WHEN NOT landed_early AND contains(file_path, '/tenant_id=isp_01/')
            THEN 'dedicated' ELSE 'shared' END AS lane,
       tenant_id,
       count(*) AS row_count,
       count(DISTINCT file_path) AS file_count
FROM parsed
GROUP BY ALL
