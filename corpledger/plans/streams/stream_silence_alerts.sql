SELECT shard, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY shard ORDER BY received_at) AS resumed_at,
       (epoch_us(coalesce(resumed_at, max(received_at) OVER ())) - epoch_us(received_at)) / 1e6
           AS silent_seconds
FROM change_feed QUALIFY silent_seconds > 21600
