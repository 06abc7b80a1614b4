WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM device_dim),
broken AS (
    SELECT tenant_id, device_id FROM device_dim
    GROUP BY ALL
    HAVING count(*) FILTER (is_current) > 1 OR bool_or(valid_to <= valid_from)
    UNION
    SELECT tenant_id, device_id FROM numbered a JOIN numbered b USING (tenant_id, device_id)
    WHERE a.n <> b.n AND b.valid_from <= a.valid_from AND a.valid_from < coalesce(b.valid_to, 'infinity')
),
turns AS (
    SELECT DISTINCT tenant_id, device_id, unnest([valid_from, coalesce(valid_to, valid_from)]) AS since
    FROM device_dim SEMI JOIN broken USING (tenant_id, device_id)
),
in_force AS (
    SELECT t.*, d.valid_from AS began, d.device_model, d.firmware_version, d.geo_region,
           to_json((began, d.device_model, d.firmware_version, d.geo_region))::VARCHAR AS version
    FROM turns t
    LEFT JOIN device_dim d
      ON d.tenant_id = t.tenant_id AND d.device_id = t.device_id
     AND d.valid_from <= since AND since < coalesce(d.valid_to, 'infinity')
    QUALIFY 1 = row_number() OVER (PARTITION BY t.tenant_id, t.device_id, since ORDER BY began DESC,
        d.device_model DESC NULLS LAST, d.firmware_version DESC NULLS LAST, d.geo_region DESC NULLS LAST)
),
steps AS (
    SELECT * FROM in_force
    QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY tenant_id, device_id ORDER BY since)
),
mended AS (
    SELECT *, lead(since) OVER (PARTITION BY tenant_id, device_id ORDER BY since) AS valid_to
    FROM steps
    QUALIFY began IS NOT NULL
)
SELECT * FROM device_dim ANTI JOIN broken USING (tenant_id, device_id)
UNION ALL
SELECT sha256(tenant_id || '||' || device_id), device_id, tenant_id,
       device_model, firmware_version, geo_region, since, valid_to, valid_to IS NULL,
       sha256(concat(device_model, '||', firmware_version, '||', geo_region))
FROM mended
