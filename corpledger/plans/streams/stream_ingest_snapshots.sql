-- uses: valid_profiles, digests
SELECT * FROM (
    SELECT DISTINCT ON (company_number, digest)
           company_number, digest AS payload_hash, received_at AS fetched_at, payload
    FROM change_feed JOIN valid_profiles ON raw = payload JOIN digests USING (raw)
    WHERE event_type = 'changed' ORDER BY received_at, delivery_id
) ANTI JOIN profile_snapshots USING (company_number, payload_hash)
