-- uses: active_roles
WITH people AS (
    SELECT person_id, count(DISTINCT company_number) AS companies,
           count(DISTINCT company_number) FILTER (status <> 'verified') AS companies_unverified,
           count(DISTINCT company_number) FILTER (status = 'overdue') AS companies_overdue,
           bool_or(status = 'verified') AS verified_elsewhere
    FROM active_roles WHERE must_verify AND person_id IS NOT NULL GROUP BY person_id
)
SELECT *, rank() OVER (ORDER BY companies_unverified DESC) AS exposure_rank
FROM people WHERE companies_unverified > 0
