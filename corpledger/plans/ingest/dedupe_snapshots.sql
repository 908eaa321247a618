-- uses: digests
SELECT DISTINCT ON (company_number, digest)
       company_number, digest AS payload_hash, received_at AS fetched_at, body AS payload
FROM responses JOIN digests ON raw = body
WHERE company_number IS NOT NULL AND http_status = 200
ORDER BY received_at, response_id
