-- uses: attempts
SELECT credential_id, date_trunc('minute', sent_at) - to_minutes(earlier) AS window_start,
       count(*) AS attempts, count(*) FILTER (http_status = 429) AS throttled,
       count(*) / 600 AS quota_share, count(*) > 600 AS over_quota
FROM (SELECT *, unnest(range(5)) AS earlier FROM attempts) GROUP BY 1, 2
