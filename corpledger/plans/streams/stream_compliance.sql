-- uses: verification_roster
SELECT company_number, count(*) AS roles, count(*) FILTER (status = 'verified') AS verified,
       count(*) FILTER (status = 'pending') AS pending, count(*) FILTER (status = 'overdue') AS overdue,
       replace(min(status), 'verified', 'compliant') AS compliance
FROM verification_roster GROUP BY company_number
