SELECT shard, timepoint + 1 AS first_missing, lead(timepoint) OVER events - 1 AS last_missing,
       last_missing - timepoint AS missing_events, min(published_at) AS published_before,
       lead(min(published_at)) OVER events AS published_after
FROM change_feed GROUP BY shard, timepoint
WINDOW events AS (PARTITION BY shard ORDER BY timepoint)
QUALIFY missing_events > 0
