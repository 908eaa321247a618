-- uses: monthly_roles
WITH RECURSIVE edges AS (
    SELECT as_of, lpad(upper(typed), 8, '0') AS parent_number, company_number
    FROM (SELECT *, replace(registration_number, ' ', '') AS typed FROM monthly_roles)
    WHERE controller_kind = 'corporate' AND regexp_full_match(typed, '\d{1,8}|[A-Za-z]{2}\d{6}')
), exposed(as_of, company_number, depth, source_number) USING KEY (as_of, company_number) AS (
    SELECT DISTINCT as_of, company_number, 0, company_number FROM monthly_roles
    WHERE as_of >= DATE '2026-06-01' AND controller_kind = 'individual' AND status <> 'verified'
    UNION ALL
    SELECT e.as_of, e.company_number, min(x.depth) + 1, min(x.source_number)
    FROM exposed x JOIN edges e ON e.as_of = x.as_of AND e.parent_number = x.company_number
    ANTI JOIN recurring.exposed seen ON seen.as_of = e.as_of AND seen.company_number = e.company_number
    GROUP BY 1, 2
)
SELECT company_number, if(as_of = DATE '2026-07-01', 'exposed', 'cleared') AS change, depth,
       source_number
FROM exposed QUALIFY count(*) OVER (PARTITION BY company_number) = 1
