-- uses: valid_profiles
WITH o AS (SELECT DISTINCT * FROM officers), c AS (SELECT DISTINCT * FROM controllers),
s AS (
    SELECT *, count(payload_hash) OVER (PARTITION BY company_number, payload_hash) AS copies
    FROM profile_snapshots LEFT JOIN valid_profiles ON raw = payload
), tests(test_name, checked, failures) AS (
    SELECT 'snapshot_unique', count(*), count(*) FILTER (copies > 1) FROM s
    UNION ALL SELECT 'status_accepted', count(*), count(*) FILTER (company_status NOT IN (
        'active', 'dissolved', 'liquidation', 'administration', 'receivership')) FROM s
    UNION ALL SELECT 'officer_start_filled', count(*), count(*) FILTER (started_on IS NULL) FROM o
    UNION ALL SELECT 'officer_dates_ordered', count(*), count(*) FILTER (ended_on < started_on) FROM o
    UNION ALL SELECT 'officer_verified_in_past', count(*),
        count(*) FILTER (verification.verified_on > timezone('UTC', fetched_at)::DATE) FROM o
    UNION ALL SELECT 'officer_company_known', count(*),
        count(*) FILTER (company_number NOT IN (SELECT company_number FROM s)) FROM o
    UNION ALL SELECT 'controller_company_known', count(*),
        count(*) FILTER (company_number NOT IN (SELECT company_number FROM s)) FROM c
    UNION ALL SELECT 'controller_natures_filled', count(*),
        count(*) FILTER (natures IS NULL OR len(natures) = 0) FROM c
)
SELECT *, failures = 0 AS passed FROM tests
