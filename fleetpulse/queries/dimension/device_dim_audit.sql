WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM device_dim)
SELECT tenant_id, device_id,
       count(*) AS version_rows,
       count(*) FILTER (is_current) AS open_rows,
       count(*) FILTER (valid_to <= valid_from) AS inverted_rows,
       count(*) FILTER (starts_inside_another) AS overlapping_rows
FROM (SELECT *, EXISTS (SELECT * FROM numbered b
                        WHERE b.tenant_id = a.tenant_id AND b.device_id = a.device_id AND b.n <> a.n
                          AND b.valid_from <= a.valid_from
                          AND a.valid_from < coalesce(b.valid_to, 'infinity'))
                    AS starts_inside_another
      FROM numbered a)
GROUP BY ALL
HAVING open_rows <> 1 OR inverted_rows > 0 OR overlapping_rows > 0
