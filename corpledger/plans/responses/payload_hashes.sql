-- uses: attempts, digests
SELECT response_id, company_number, digest AS payload_hash
FROM attempts LEFT JOIN digests ON body = raw
WHERE company_number IS NOT NULL AND http_status < 400
