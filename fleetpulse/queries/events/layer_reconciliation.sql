SELECT _ingest_date, tenant_id,
       count(*) AS bronze_rows,
       count(*) FILTER (NOT is_clean) AS quarantined_rows,
       count(*) FILTER (is_clean AND NOT survives) AS superseded_rows,
       count(*) FILTER (survives) AS silver_rows,
       100 * silver_rows / bronze_rows AS completeness_pct
FROM (SELECT *, precedence IN (SELECT precedence FROM silver) AS survives FROM judged)
GROUP BY _ingest_date, tenant_id
