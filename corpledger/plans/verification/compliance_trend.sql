-- uses: monthly_roles
WITH cells AS (
    SELECT began::DATE AS as_of, unnest(['director', 'controller']) AS role_kind, true AS must_verify
    FROM generate_series(DATE '2025-08-01', DATE '2026-07-01', INTERVAL 1 MONTH) AS calendar(began)
)
SELECT as_of, role_kind, count(status) AS roles, count(*) FILTER (status = 'verified') AS verified,
       count(*) FILTER (status = 'pending') AS pending, count(*) FILTER (status = 'overdue') AS overdue,
       verified / nullif(roles, 0) AS verified_share
FROM cells LEFT JOIN monthly_roles USING (as_of, role_kind, must_verify)
GROUP BY as_of, role_kind
