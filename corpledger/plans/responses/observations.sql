-- The attempts that brought a valid profile with status 200.
-- uses: attempts, valid_profiles, digests
SELECT response_id, run_id, company_number, received_at,
       company_name, company_status, company_type, digest
FROM attempts JOIN valid_profiles ON body = raw JOIN digests USING (raw)
WHERE company_number IS NOT NULL AND http_status = 200
