-- The layers of the lake, which the statements in the folders beside this file build on.
WITH
-- Landed lines, parsed member by member.
json_lines AS (
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
                   THEN line_text::JSON END AS doc
    FROM landing_lines
    WHERE regexp_matches(line_text, '[^ \t\n\v\f\r]')
),
json_members AS (
    SELECT file_path, line_no, arrived_at, member.key AS name, member.type AS kind,
           member.value ->> '$' AS text,
           CASE WHEN name IN ('signal_strength_dbm', 'connected_clients')
                    THEN kind LIKE '%BIGINT' AND try_cast(text AS INTEGER) IS NOT NULL
                WHEN name = 'uptime_seconds'
                    THEN kind LIKE '%BIGINT' AND try_cast(text AS BIGINT) IS NOT NULL
                WHEN name IN ('throughput_mbps_down', 'throughput_mbps_up', 'cpu_utilization_pct',
                              'memory_utilization_pct', 'channel_utilization_pct_2g',
                              'channel_utilization_pct_5g')
                    THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                WHEN name = 'reboot_flag' THEN kind = 'BOOLEAN'
                WHEN name = 'error_codes' THEN kind = 'ARRAY'
                WHEN name = 'event_timestamp' THEN try_cast(text AS TIMESTAMPTZ) IS NOT NULL
                WHEN name IN ('event_id', 'tenant_id', 'device_id', 'device_model',
                              'firmware_version', 'geo_region') THEN true
           END AS fits
    FROM json_lines, json_each(doc) AS member
),
json_values AS (
    SELECT file_path, line_no, bool_or(NOT fits AND kind <> 'NULL') AS has_misfit,
           map(list(name), list(CASE WHEN fits THEN text END)) AS v
    FROM json_members
    GROUP BY ALL
),
parsed AS (
    SELECT file_path, line_no, arrived_at, line_text,
           max(arrived_at) OVER (PARTITION BY file_path) < TIMESTAMP '2025-06-29' AS landed_early,
           CASE WHEN doc IS NULL THEN 'unreadable' WHEN has_misfit THEN 'misfit' ELSE 'ok' END
               AS parse_status,
           v['event_id'] AS event_id, v['tenant_id'] AS tenant_id, v['device_id'] AS device_id,
           v['device_model'] AS device_model, v['firmware_version'] AS firmware_version,
           CASE WHEN regexp_matches(v['event_timestamp'], 'T.*[Z+-]')
                THEN make_timestamp(epoch_us(v['event_timestamp']::TIMESTAMPTZ))
                ELSE v['event_timestamp']::TIMESTAMP END AS event_timestamp,
           v['signal_strength_dbm']::INTEGER AS signal_strength_dbm,
           v['throughput_mbps_down']::DOUBLE AS throughput_mbps_down,
           v['throughput_mbps_up']::DOUBLE AS throughput_mbps_up,
           v['connected_clients']::INTEGER AS connected_clients,
           v['cpu_utilization_pct']::DOUBLE AS cpu_utilization_pct,
           v['memory_utilization_pct']::DOUBLE AS memory_utilization_pct,
           v['channel_utilization_pct_2g']::DOUBLE AS channel_utilization_pct_2g,
           v['channel_utilization_pct_5g']::DOUBLE AS channel_utilization_pct_5g,
           v['uptime_seconds']::BIGINT AS uptime_seconds,
           v['reboot_flag']::BOOLEAN AS reboot_flag,
           v['error_codes']::JSON::VARCHAR[] AS error_codes,
           v['geo_region'] AS geo_region
    FROM json_lines LEFT JOIN json_values USING (file_path, line_no)
),
-- Bronze as given ('extract'), and as one ingest of the landed lines would leave it ('landing').
deliveries AS (
    SELECT 'extract' AS origin, * FROM raw_telemetry
    UNION ALL
    SELECT 'landing',
           * EXCLUDE (file_path, line_no, arrived_at, line_text, landed_early, parse_status),
           TIMESTAMP '2025-06-30', file_path, '2025-06-30'
    FROM parsed
),
rules(place, rule_name, severity) AS (
    VALUES (1, 'device_id_not_null', 'CRITICAL'),
           (2, 'tenant_id_not_null', 'CRITICAL'),
           (3, 'event_timestamp_not_null', 'CRITICAL'),
           (4, 'event_timestamp_not_future', 'ERROR'),
           (5, 'signal_strength_in_range', 'ERROR'),
           (6, 'throughput_non_negative', 'ERROR'),
           (7, 'connected_clients_non_negative', 'ERROR'),
           (8, 'cpu_pct_in_range', 'WARN'),
           (9, 'memory_pct_in_range', 'WARN')
),
verdicts AS (
    SELECT *,
           list_filter([
               CASE WHEN coalesce(replace(device_id, ' ', ''), '') = '' THEN 'device_id_not_null' END,
               CASE WHEN tenant_id IS NULL THEN 'tenant_id_not_null' END,
               CASE WHEN event_timestamp IS NULL THEN 'event_timestamp_not_null' END,
               CASE WHEN event_timestamp > TIMESTAMP '2025-06-30 00:05:00'
                    THEN 'event_timestamp_not_future' END,
               CASE WHEN signal_strength_dbm < -120 OR signal_strength_dbm > 0
                    THEN 'signal_strength_in_range' END,
               CASE WHEN least(throughput_mbps_down, throughput_mbps_up) < 0
                    THEN 'throughput_non_negative' END,
               CASE WHEN connected_clients < 0 THEN 'connected_clients_non_negative' END
           ], lambda name: name IS NOT NULL) AS failed,
           list_filter([
               CASE WHEN abs(cpu_utilization_pct - 50) > 50 THEN 'cpu_pct_in_range' END,
               CASE WHEN abs(memory_utilization_pct - 50) > 50 THEN 'memory_pct_in_range' END
           ], lambda name: name IS NOT NULL) AS warned,
           coalesce(device_id, '') = '' OR tenant_id IS NULL OR event_timestamp IS NULL AS set_aside,
           CASE WHEN signal_strength_dbm IS NULL THEN 50
                ELSE least(greatest(2 * (signal_strength_dbm::DOUBLE + 100), 0), 100) END
               AS signal_score,
           greatest(100 - coalesce(cpu_utilization_pct, 50), 0) AS cpu_score,
           greatest(100 - coalesce(memory_utilization_pct, 50), 0) AS memory_score,
           throughput_mbps_up / nullif(throughput_mbps_down, 0) AS ratio,
           CASE WHEN coalesce(throughput_mbps_down, 0) = 0 THEN 50
                ELSE least(coalesce(ratio, 1) * 100, 100) END AS ratio_score
    FROM deliveries
),
-- Doubles are rounded half up as they are printed, hence the way through text.
measured AS (
    SELECT *,
           len(failed) = 0 AS is_clean,
           NOT set_aside AND NOT list_has_any(failed, ['event_timestamp_not_future',
               'signal_strength_in_range', 'throughput_non_negative']) AS is_streamed,
           strftime(event_timestamp, '%Y-%m-%d') AS event_date,
           hour(event_timestamp)::INTEGER AS event_hour,
           CASE WHEN signal_strength_dbm IS NULL OR signal_strength_dbm < -80 THEN 'UNUSABLE'
                WHEN signal_strength_dbm < -70 THEN 'POOR'
                WHEN signal_strength_dbm < -60 THEN 'FAIR'
                WHEN signal_strength_dbm < -50 THEN 'GOOD'
                ELSE 'EXCELLENT' END AS signal_quality_bucket,
           round(try_cast(ratio::VARCHAR AS DECIMAL(38, 22)), 4)::DOUBLE AS throughput_ratio,
           coalesce(len(error_codes), 0)::INTEGER AS error_count,
           round(try_cast((0.4 * signal_score + 0.2 * cpu_score + 0.2 * memory_score
                           + 0.2 * ratio_score)::VARCHAR AS DECIMAL(38, 22)), 2) AS exact_score,
           exact_score::DOUBLE AS health_score,
           _ingest_timestamp AS _source_ingest_ts,
           TIMESTAMP '2025-06-30' AS _processed_timestamp,
           row_number() OVER (ORDER BY
               _ingest_timestamp, device_id NULLS FIRST, device_model NULLS FIRST,
               firmware_version NULLS FIRST, event_timestamp NULLS FIRST,
               signal_strength_dbm NULLS FIRST, throughput_mbps_down NULLS FIRST,
               throughput_mbps_up NULLS FIRST, connected_clients NULLS FIRST,
               cpu_utilization_pct NULLS FIRST, memory_utilization_pct NULLS FIRST,
               channel_utilization_pct_2g NULLS FIRST, channel_utilization_pct_5g NULLS FIRST,
               uptime_seconds NULLS FIRST, reboot_flag NULLS FIRST,
               list_transform(error_codes, lambda code: coalesce('+' || code, '')) NULLS FIRST,
               geo_region NULLS FIRST, _source_file NULLS FIRST, _ingest_date) AS precedence
    FROM verdicts
),
winners AS (
    SELECT *, CASE WHEN event_id IS NULL THEN 1 ELSE count(*) OVER same_event END AS deliveries
    FROM measured
    WHERE is_clean
    WINDOW same_event AS (PARTITION BY origin, tenant_id, event_id)
    QUALIFY event_id IS NULL OR precedence = max(precedence) OVER same_event
),
judged AS (SELECT * FROM measured WHERE origin = 'extract'),
silver AS (SELECT * FROM winners WHERE origin = 'extract'),
streamed AS (SELECT * FROM judged WHERE is_streamed),
-- Each clean delivery as the dimension version that it would open.
snapshots AS (
    SELECT *,
           sha256(tenant_id || '||' || device_id) AS device_sk,
           sha256(concat(device_model, '||', firmware_version, '||', geo_region)) AS row_hash,
           precedence IN (SELECT precedence FROM silver) AS in_silver,
           row_number() OVER (ORDER BY event_timestamp, event_id NULLS FIRST,
               device_model NULLS FIRST, firmware_version NULLS FIRST, geo_region NULLS FIRST)
               AS recency
    FROM judged
    WHERE is_clean
),
at_event_time AS (
    SELECT e.*, d.valid_from AS dim_valid_from, d.device_model AS dim_device_model,
           d.firmware_version AS dim_firmware_version, d.geo_region AS dim_geo_region
    FROM silver e
    LEFT JOIN device_dim d
      ON d.tenant_id = e.tenant_id AND d.device_id = e.device_id
     AND d.valid_from <= e.event_timestamp AND e.event_timestamp < coalesce(d.valid_to, 'infinity')
    QUALIFY 1 = row_number() OVER (PARTITION BY precedence ORDER BY d.valid_from DESC,
        d.device_model DESC NULLS LAST, d.firmware_version DESC NULLS LAST,
        d.geo_region DESC NULLS LAST)
),
-- Gold.
days_by_origin AS (
    SELECT origin, tenant_id, device_id, event_date,
           count(*) AS event_count,
           avg(health_score) AS avg_health_score,
           min(health_score) AS min_health_score,
           max(health_score) AS max_health_score,
           avg(signal_strength_dbm) AS avg_signal_dbm,
           avg(throughput_mbps_down) AS avg_throughput_down_mbps,
           avg(throughput_mbps_up) AS avg_throughput_up_mbps,
           avg(connected_clients) AS avg_connected_clients,
           max(connected_clients) AS peak_connected_clients,
           count(*) FILTER (reboot_flag) AS reboot_count,
           sum(error_count)::BIGINT AS total_errors,
           count(*) FILTER (signal_quality_bucket = 'POOR') AS poor_signal_events,
           count(*) FILTER (signal_quality_bucket = 'UNUSABLE') AS unusable_signal_events
    FROM winners
    GROUP BY ALL
),
device_days AS (SELECT * EXCLUDE (origin) FROM days_by_origin WHERE origin = 'extract'),
sla_hours AS (
    SELECT tenant_id, event_date, event_hour,
           count(*) AS active_devices,
           count(*) FILTER (healthy) AS healthy_devices,
           avg(score) AS avg_tenant_health_score,
           (20000 * healthy_devices + active_devices) // (2 * active_devices) / 100
               AS healthy_device_pct
    FROM (SELECT tenant_id, event_date, event_hour, device_id, avg(health_score) AS score,
                 sum(exact_score - 70) >= 0 AS healthy
          FROM silver
          GROUP BY ALL)
    GROUP BY tenant_id, event_date, event_hour
),
signal_sla_hours AS (
    SELECT origin, tenant_id, event_date, event_hour,
           count(*) AS active_devices,
           count(*) FILTER (signal >= -65) AS healthy_devices,
           (20000 * healthy_devices + active_devices) // (2 * active_devices) / 100
               AS healthy_device_pct
    FROM (SELECT origin, tenant_id, event_date, event_hour, device_id,
                 avg(signal_strength_dbm) AS signal
          FROM measured
          WHERE is_streamed
          GROUP BY ALL)
    GROUP BY origin, tenant_id, event_date, event_hour
),
network_days AS (
    SELECT tenant_id, event_date,
           count(DISTINCT device_id) AS active_devices,
           quantile_disc(throughput_mbps_down, 0.5) AS throughput_down_p50_mbps,
           quantile_disc(throughput_mbps_down, 0.95) AS throughput_down_p95_mbps,
           quantile_disc(throughput_mbps_down, 0.99) AS throughput_down_p99_mbps,
           avg(signal_strength_dbm) AS avg_signal_dbm,
           quantile_disc(signal_strength_dbm, 0.05) AS signal_dbm_p05,
           count(*) FILTER (signal_strength_dbm >= -50) AS excellent_signal_events,
           count(*) FILTER (signal_strength_dbm BETWEEN -80 AND -71) AS poor_signal_events
    FROM silver
    GROUP BY ALL
)
