SELECT company_number, count(*) AS versions, count(*) - count(payload_hash) AS unhashed,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM profile_snapshots GROUP BY company_number
