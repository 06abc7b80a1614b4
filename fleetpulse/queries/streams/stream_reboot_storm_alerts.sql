SELECT tenant_id, device_id, event_date,
       len(times) AS reboot_count,
       times[1] AS first_reboot_at,
       times[4] AS storm_at,
       times[-1] AS last_reboot_at
FROM (SELECT tenant_id, device_id, event_date, list_sort(list(DISTINCT event_timestamp)) AS times
      FROM streamed
      WHERE reboot_flag
      GROUP BY ALL)
WHERE len(times) > 3
