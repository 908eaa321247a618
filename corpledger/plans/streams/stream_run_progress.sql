-- uses: resolve_attempts
SELECT run_id, count(*) AS requests, count(*) FILTER (outcome = 'ok') AS ok,
       count(*) FILTER (outcome = 'not_found') AS not_found,
       count(*) FILTER (outcome = 'auth_error') AS auth_error,
       count(*) FILTER (outcome = 'api_error') AS api_error,
       count(*) FILTER (outcome = 'retries_exhausted') AS retries_exhausted,
       count(*) FILTER (outcome = 'incomplete') AS incomplete, max(received_at) AS last_decided_at
FROM resolve_attempts GROUP BY run_id
