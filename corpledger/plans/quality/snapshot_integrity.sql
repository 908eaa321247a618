-- uses: digests, profile_checks
WITH examined AS (
    SELECT snapshot_id, company_number,
           payload_hash IS NULL AS missing_hash,
           payload_hash IS NOT NULL AND payload_hash IS DISTINCT FROM digest AS hash_mismatch,
           violations IS DISTINCT FROM '' AS invalid_profile,
           json_type(doc, '$.company_number') = 'VARCHAR'
               AND (doc ->> 'company_number') <> company_number AS number_mismatch,
           count(digest) OVER (PARTITION BY company_number, digest ORDER BY fetched_at, snapshot_id) > 1
               AS repeated_content
    FROM profile_snapshots LEFT JOIN digests ON raw = payload LEFT JOIN profile_checks USING (raw)
)
SELECT snapshot_id, problem, company_number
FROM examined UNPIVOT (found FOR problem IN (
    missing_hash, hash_mismatch, invalid_profile, number_mismatch, repeated_content))
WHERE found
