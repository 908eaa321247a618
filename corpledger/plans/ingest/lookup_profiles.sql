-- uses: read_keys, resolve_attempts, attempts, valid_profiles
WITH last_requests AS (
    SELECT DISTINCT ON (run_id, company_number) run_id, company_number, response_id, outcome
    FROM resolve_attempts ORDER BY received_at DESC, response_id DESC
)
SELECT k.run_id, k.company_number, response_id, raw IS NOT NULL AS ok,
       CASE WHEN outcome IS NULL THEN 'no_response'
            WHEN outcome <> 'ok' THEN outcome
            WHEN raw IS NULL THEN 'invalid_payload' END AS error,
       raw AS payload
FROM read_keys k
LEFT JOIN last_requests USING (run_id, company_number)
LEFT JOIN attempts USING (response_id)
LEFT JOIN valid_profiles ON raw = if(outcome = 'ok', body, NULL)
