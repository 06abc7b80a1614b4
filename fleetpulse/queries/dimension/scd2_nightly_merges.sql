WITH RECURSIVE nightly_events AS (
    SELECT *, (_ingest_timestamp - INTERVAL 1 MICROSECOND)::DATE - DATE '2025-06-23' AS night
    FROM snapshots
    WHERE night BETWEEN 0 AND 6
    QUALIFY event_id IS NULL
         OR precedence = max(precedence) OVER (PARTITION BY night, tenant_id, event_id)
),
latest AS (
    SELECT * FROM nightly_events
    QUALIFY recency = max(recency) OVER (PARTITION BY night, tenant_id, device_id)
),
-- The whole dimension as it stands before each night.
states AS (
    SELECT *, 0::BIGINT AS night FROM device_dim
    UNION ALL (
        WITH accepted AS (
            SELECT s.* FROM latest s
            ANTI JOIN states d ON d.tenant_id = s.tenant_id AND d.device_id = s.device_id
                              AND d.is_current AND d.valid_from >= s.event_timestamp
            WHERE s.night = (SELECT max(night) FROM states)
        )
        SELECT d.* REPLACE (coalesce(s.event_timestamp, d.valid_to) AS valid_to,
                            d.is_current AND s.event_timestamp IS NULL AS is_current,
                            d.night + 1 AS night)
        FROM states d
        LEFT JOIN accepted s ON d.tenant_id = s.tenant_id AND d.device_id = s.device_id
                            AND d.is_current AND d.row_hash <> s.row_hash
        WHERE d.night < 7
        UNION ALL
        SELECT device_sk, device_id, tenant_id, device_model, firmware_version, geo_region,
               event_timestamp, NULL, true, row_hash, night + 1
        FROM accepted s
        ANTI JOIN states d ON d.tenant_id = s.tenant_id AND d.device_id = s.device_id
                          AND d.is_current AND d.row_hash = s.row_hash
    )
)
SELECT * EXCLUDE (night) FROM states WHERE night = 7
