-- uses: read_keys
SELECT snapshot_id, company_number,
       row_number() OVER (PARTITION BY company_number ORDER BY fetched_at DESC, snapshot_id DESC)
           AS recency,
       fetched_at, http_status, payload
FROM profile_snapshots SEMI JOIN read_keys USING (company_number)
