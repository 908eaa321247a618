-- uses: to_snapshots, digests
WITH first_fetches AS (
    SELECT DISTINCT ON (company_number, digest)
           company_number, fetched_at, http_status, payload, digest AS payload_hash
    FROM to_snapshots JOIN digests ON raw = payload ORDER BY fetched_at, arrival_id
)
SELECT * EXCLUDE (snapshot_id), false AS is_new FROM profile_snapshots
UNION ALL
SELECT *, true FROM first_fetches ANTI JOIN profile_snapshots USING (company_number, payload_hash)
