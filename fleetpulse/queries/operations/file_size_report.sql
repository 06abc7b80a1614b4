SELECT table_name, num_files, live_bytes::BIGINT AS size_bytes,
       (2000 * live_bytes + 1073741824) // (2 * 1073741824::BIGINT) / 1000 AS size_gb,
       last_modified, reclaimable_bytes, TIMESTAMP '2025-06-30' AS observed_at
FROM (SELECT table_name,
             count(*) FILTER (removed_at IS NULL) AS num_files,
             coalesce(sum(size_bytes) FILTER (removed_at IS NULL), 0) AS live_bytes,
             max(modified_at) FILTER (removed_at IS NULL) AS last_modified,
             coalesce(sum(size_bytes) FILTER (removed_at < TIMESTAMP '2025-06-23'), 0)::BIGINT
                 AS reclaimable_bytes
      FROM table_files
      GROUP BY table_name)
