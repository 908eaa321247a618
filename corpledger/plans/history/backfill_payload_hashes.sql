-- uses: digests
WITH hashed AS (
    SELECT *, coalesce(payload_hash, digest) AS hash
    FROM profile_snapshots LEFT JOIN digests ON raw = payload
)
SELECT snapshot_id, company_number, hash AS payload_hash,
       if(hash IS NULL, snapshot_id, first(snapshot_id) OVER (
           PARTITION BY company_number, hash ORDER BY fetched_at, snapshot_id)) AS kept_id,
       CASE WHEN kept_id <> snapshot_id THEN 'dropped'
            WHEN hash IS DISTINCT FROM hashed.payload_hash THEN 'backfilled' ELSE 'kept' END AS action
FROM hashed
