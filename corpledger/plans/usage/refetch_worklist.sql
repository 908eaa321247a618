-- uses: read_keys
WITH candidates AS (
    SELECT company_number FROM read_keys UNION SELECT company_number FROM profile_snapshots
), successes AS (
    SELECT company_number, max(fetched_at) AS last_success_at
    FROM (SELECT company_number, fetched_at FROM profile_snapshots
          UNION ALL SELECT company_number, received_at FROM responses WHERE http_status = 200)
    GROUP BY company_number
), gone AS (
    SELECT company_number FROM responses WHERE http_status IN (200, 404)
    GROUP BY company_number HAVING last(http_status ORDER BY received_at, response_id) = 404
)
SELECT company_number, last_success_at,
       row_number() OVER (ORDER BY last_success_at NULLS FIRST, company_number) AS priority,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' + to_seconds((priority - 1) // 600 * 300) AS planned_at
FROM candidates ANTI JOIN gone USING (company_number) LEFT JOIN successes USING (company_number)
WHERE coalesce(last_success_at < TIMESTAMPTZ '2026-06-01 00:00:00+00', true)
