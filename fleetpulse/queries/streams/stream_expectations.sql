WITH expectations(expectation, policy) AS (
    SELECT rule_name, CASE severity WHEN 'CRITICAL' THEN 'fail' WHEN 'ERROR' THEN 'drop' ELSE 'keep' END
    FROM rules
    WHERE rule_name <> 'connected_clients_non_negative'
    UNION ALL
    SELECT 'valid_event_id', 'keep'
),
failures AS (
    SELECT unnest(list_filter(failed || warned, lambda name: name <> 'device_id_not_null')) AS name
    FROM judged
    UNION ALL SELECT 'device_id_not_null' FROM judged WHERE coalesce(device_id, '') = ''
    UNION ALL SELECT 'valid_event_id' FROM judged WHERE event_id IS NULL
)
SELECT expectation, policy,
       (SELECT count(*) FROM judged) - count(name) AS passed_rows,
       count(name) AS failed_rows
FROM expectations LEFT JOIN failures ON name = expectation
GROUP BY expectation, policy
