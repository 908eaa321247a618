-- Each event of the feed as its first delivery had it.
SELECT DISTINCT ON (shard, timepoint) * FROM change_feed ORDER BY received_at, delivery_id
