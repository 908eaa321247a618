-- uses: dedupe_snapshots
SELECT * FROM dedupe_snapshots ANTI JOIN profile_snapshots USING (company_number, payload_hash)
