-- uses: latest_profiles, verification_roster, status_history, ownership_edges, compliance_mart
SELECT 'latest_profiles' AS model, 'staging' AS layer, count(*) AS row_count,
       count(DISTINCT company_number) AS companies FROM latest_profiles
UNION ALL SELECT 'verification_roster', 'staging', count(*), count(DISTINCT company_number)
FROM verification_roster
UNION ALL SELECT 'status_history', 'intermediate', count(*), count(DISTINCT company_number)
FROM status_history
UNION ALL SELECT 'ownership_edges', 'intermediate', count(*), count(DISTINCT company_number)
FROM ownership_edges
UNION ALL SELECT 'compliance_mart', 'mart', count(*), count(DISTINCT company_number)
FROM compliance_mart
