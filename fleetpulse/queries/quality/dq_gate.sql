WITH critical AS (
    SELECT _ingest_timestamp, place, rule_name, count(*) AS violations
    FROM (SELECT _ingest_timestamp, unnest(failed) AS rule_name FROM judged)
    JOIN rules USING (rule_name)
    WHERE severity = 'CRITICAL'
    GROUP BY ALL
),
batches AS (
    SELECT _ingest_timestamp, count(*) AS total_rows, count(*) FILTER (is_clean) AS clean_rows
    FROM judged
    GROUP BY ALL
)
SELECT _ingest_timestamp, total_rows,
       coalesce(sum(violations), 0)::BIGINT AS critical_failures,
       coalesce(string_agg(rule_name, ',' ORDER BY place), '') AS critical_rules,
       critical_failures = 0 AS passed,
       CASE WHEN passed THEN clean_rows ELSE 0 END AS released_rows
FROM batches LEFT JOIN critical USING (_ingest_timestamp)
GROUP BY _ingest_timestamp, total_rows, clean_rows
