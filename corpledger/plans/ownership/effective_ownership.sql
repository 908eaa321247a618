-- uses: active_roles, ownership_edges, ownership_cycles
WITH RECURSIVE acyclic AS (
    SELECT e.* FROM ownership_edges e
    LEFT JOIN ownership_cycles above ON above.company_number = e.parent_number
    LEFT JOIN ownership_cycles below ON below.company_number = e.company_number
    WHERE coalesce(above.ring_id <> below.ring_id, true)
), routes AS (
    SELECT company_number, share, status FROM active_roles WHERE controller_kind = 'individual'
    UNION ALL
    SELECT e.company_number, share * min_share, status
    FROM routes JOIN acyclic e ON parent_number = routes.company_number
)
SELECT company_number, sum(share) AS traced_share,
       sum(if(status = 'verified', 0, share)) AS unverified_share
FROM routes GROUP BY company_number HAVING traced_share > 0
