-- uses: attempts, observations
WITH compared AS (
    SELECT response_id, digest,
           lag(digest) OVER (PARTITION BY company_number ORDER BY received_at, response_id) AS before
    FROM observations
)
SELECT run_id, count(*) AS attempts, count(digest) FILTER (before IS NULL) AS first_seen,
       count(*) FILTER (digest = before) AS unchanged, count(*) FILTER (digest <> before) AS changed,
       (first_seen + changed) / count(*) AS useful_share
FROM attempts LEFT JOIN compared USING (response_id)
WHERE company_number IS NOT NULL GROUP BY run_id
