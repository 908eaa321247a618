-- uses: feed_events, valid_profiles
SELECT shard, timepoint, company_number, published_at,
       lag(company_status) OVER company AS old_status, company_status AS new_status
FROM feed_events JOIN valid_profiles ON raw = payload
WHERE event_type = 'changed'
WINDOW company AS (PARTITION BY company_number ORDER BY published_at, timepoint, shard)
QUALIFY row_number() OVER company > 1 AND old_status IS DISTINCT FROM new_status
