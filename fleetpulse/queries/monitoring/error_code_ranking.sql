SELECT tenant_id, error_code,
       (row_number() OVER (PARTITION BY tenant_id
                           ORDER BY count(DISTINCT device_id) DESC, count(*) DESC, error_code))::INTEGER
           AS code_rank,
       count(DISTINCT device_id) AS device_count,
       count(DISTINCT precedence) AS event_count,
       count(*) AS occurrences
FROM (SELECT *, unnest(error_codes) AS error_code FROM silver)
WHERE error_code IS NOT NULL
GROUP BY tenant_id, error_code
QUALIFY code_rank <= 10
