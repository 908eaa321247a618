-- uses: new_snapshots
SELECT * EXCLUDE (snapshot_id) FROM profile_snapshots
UNION ALL
SELECT company_number, fetched_at, 200, payload, payload_hash FROM new_snapshots
