SELECT file_path, line_no,
       CASE WHEN p.arrived_at < TIMESTAMP '2025-06-29' THEN 1 ELSE 2 END AS delivery,
       event_id, tenant_id, device_id, event_timestamp,
       try_cast(CASE WHEN delivery = 2 THEN doc ->> 'channel_utilization_pct_6g' END AS DOUBLE)
           AS channel_utilization_pct_6g,
       try_cast(CASE WHEN delivery = 2 THEN doc ->> 'mesh_hops' END AS BIGINT) AS mesh_hops,
       CASE WHEN delivery = 2 THEN doc ->> 'wan_link' END AS wan_link
FROM parsed p JOIN json_lines USING (file_path, line_no)
