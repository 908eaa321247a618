-- uses: resolve_attempts, read_keys, attempts, valid_profiles
SELECT r.company_number, r.received_at AS fetched_at, 200 AS http_status, body AS payload,
       response_id AS arrival_id
FROM resolve_attempts r
SEMI JOIN read_keys USING (run_id, company_number)
JOIN attempts USING (response_id)
JOIN valid_profiles ON raw = body
WHERE outcome = 'ok'
