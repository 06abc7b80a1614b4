SELECT rule_name, count(*) AS violations,
       (row_number() OVER (ORDER BY count(*) DESC, rule_name))::INTEGER AS rule_rank
FROM (SELECT unnest(failed) AS rule_name
      FROM judged
      WHERE _ingest_timestamp >= TIMESTAMP '2025-06-23')
GROUP BY rule_name
