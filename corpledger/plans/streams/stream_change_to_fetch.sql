-- uses: feed_events
SELECT DISTINCT ON (shard, timepoint) shard, timepoint, e.company_number, published_at, response_id,
       (epoch_us(sent_at) - epoch_us(published_at)) / 1e6 AS lag_seconds
FROM feed_events e
LEFT JOIN responses r ON r.company_number = e.company_number AND http_status = 200
                     AND sent_at BETWEEN published_at AND published_at + INTERVAL 24 HOUR
WHERE event_type = 'changed' ORDER BY sent_at, response_id
