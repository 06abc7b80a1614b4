SELECT name AS field_name,
       coalesce(string_agg(DISTINCT json_kind, ',' ORDER BY json_kind), '') AS json_kinds,
       count(*) AS line_count,
       count(json_kind) AS value_count,
       count(DISTINCT file_path) AS file_count,
       min(arrived_at) AS first_seen,
       max(arrived_at) AS last_seen
FROM (SELECT *, CASE WHEN kind = 'VARCHAR' THEN 'string'
                     WHEN kind IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(kind)
                     WHEN kind <> 'NULL' THEN 'number' END AS json_kind
      FROM json_members
      WHERE fits IS NULL)
GROUP BY name
