-- uses: attempts
WITH trailing_misses AS (
    SELECT company_number, received_at FROM attempts WHERE http_status IN (200, 404)
    QUALIFY min(http_status) OVER (
        PARTITION BY company_number ORDER BY received_at DESC, response_id DESC) = 404
), known AS (
    SELECT company_number, max(fetched_at) AS last_seen_at
    FROM (SELECT company_number, fetched_at FROM profile_snapshots
          UNION ALL SELECT company_number, received_at FROM attempts WHERE http_status = 200)
    GROUP BY company_number
)
SELECT company_number, last_seen_at, min(received_at) AS missing_since, count(*) AS not_found_count
FROM trailing_misses JOIN known USING (company_number) GROUP BY ALL
