WITH loads(source, loaded_at) AS (
    SELECT 'responses', received_at FROM responses WHERE http_status = 200
    UNION ALL SELECT 'profile_snapshots', fetched_at FROM profile_snapshots
    UNION ALL SELECT 'officers', fetched_at FROM officers
    UNION ALL SELECT 'controllers', fetched_at FROM controllers
    UNION ALL SELECT 'change_feed/' || shard, received_at FROM change_feed
    UNION ALL SELECT unnest(['responses', 'profile_snapshots', 'officers', 'controllers']), NULL
)
SELECT source,
       max(loaded_at) FILTER (loaded_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00') AS last_loaded_at,
       (epoch_us(TIMESTAMP '2026-07-01') - epoch_us(last_loaded_at)) // 1000000 AS age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 259200 THEN 'error'
            WHEN age_seconds > 86400 THEN 'warn' ELSE 'pass' END AS freshness
FROM loads GROUP BY source
