SELECT rule_name, severity, violations,
       (SELECT count(*) FROM judged) AS total_rows,
       (SELECT count(*) FROM judged WHERE is_clean) AS passed_rows,
       (SELECT count(*) FROM judged WHERE NOT is_clean) AS quarantined_rows,
       (sum(violations) FILTER (severity = 'CRITICAL') OVER ())::BIGINT AS critical_failures
FROM (SELECT rule_name, severity, count(broken) AS violations
      FROM rules
      LEFT JOIN (SELECT unnest(failed || warned) AS broken FROM judged) ON broken = rule_name
      GROUP BY ALL)
