SELECT device_model, firmware_version, rule_name, group_rows,
       count(*) AS violations,
       count(*) / group_rows AS violation_rate,
       count(*) / group_rows / (sum(count(*)) OVER (PARTITION BY rule_name) / all_rows) AS lift
FROM (SELECT *, unnest(failed || warned) AS rule_name
      FROM (SELECT *, count(*) OVER (PARTITION BY device_model, firmware_version) AS group_rows,
                   count(*) OVER () AS all_rows
            FROM judged))
GROUP BY device_model, firmware_version, rule_name, group_rows, all_rows
