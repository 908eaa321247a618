-- uses: compliance_mart, latest_profiles
SELECT level,
       if(level IN ('both', 'jurisdiction'), coalesce(jurisdiction, 'unknown'), 'all') AS jurisdiction,
       if(level IN ('both', 'company_type'), coalesce(company_type, 'unknown'), 'all') AS company_type,
       count(*) AS companies, count(*) FILTER (compliance = 'compliant') AS compliant,
       count(*) FILTER (compliance = 'overdue') AS overdue,
       sum(directors + controllers)::BIGINT AS roles,
       sum(directors_verified + controllers_verified) / nullif(roles, 0) AS verified_share
FROM (SELECT *, unnest(['both', 'jurisdiction', 'company_type', 'total']) AS level FROM compliance_mart) m
LEFT JOIN latest_profiles USING (company_number)
WHERE m.company_status IS DISTINCT FROM 'dissolved'
GROUP BY 1, 2, 3
