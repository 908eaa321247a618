SELECT shard, timezone('UTC', date_trunc('hour', timezone('UTC', published_at))) AS hour_start,
       count(*) AS deliveries, count(DISTINCT timepoint) AS events, deliveries - events AS replays,
       count(*) FILTER (received_at > published_at + INTERVAL 600 SECOND) AS late_deliveries,
       max(epoch_us(received_at) - epoch_us(published_at)) / 1e6 AS max_delay_seconds
FROM change_feed GROUP BY 1, 2
