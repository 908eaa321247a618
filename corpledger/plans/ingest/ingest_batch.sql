-- uses: lookup_profiles, attempts
SELECT k.run_id, k.company_number, ok, error, http_status
FROM lookup_profiles k LEFT JOIN attempts USING (response_id)
