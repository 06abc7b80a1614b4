SELECT table_name, partition_date, tenant_id,
       count(*) AS live_files,
       count(*) FILTER (size_bytes < 67108864) AS small_files,
       (sum(size_bytes) FILTER (size_bytes < 67108864))::BIGINT AS small_bytes,
       greatest((small_bytes + 134217727) // 134217728, 1) AS target_files,
       small_files - target_files AS files_saved
FROM table_files
WHERE removed_at IS NULL
GROUP BY table_name, partition_date, tenant_id
HAVING small_files >= 2
