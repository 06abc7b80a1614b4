SELECT strftime(morning, '%Y-%m-%d') AS snapshot_date, tenant_id, firmware_version,
       count(*) AS device_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY morning, tenant_id) AS fleet_pct
FROM (SELECT *
      FROM generate_series(TIMESTAMP '2025-05-24', TIMESTAMP '2025-06-23', INTERVAL 1 DAY) t(morning)
      JOIN device_dim ON valid_from <= morning AND morning < coalesce(valid_to, 'infinity')
      QUALIFY 1 = row_number() OVER (PARTITION BY morning, tenant_id, device_id
                                     ORDER BY valid_from DESC, firmware_version DESC NULLS LAST))
GROUP BY morning, tenant_id, firmware_version
