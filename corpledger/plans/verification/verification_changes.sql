-- uses: role_records
WITH compared AS (
    SELECT *, lag(verified_on) OVER (PARTITION BY role_kind, role_id ORDER BY fetched_at, record_id)
                  AS old_verified_on
    FROM role_records WHERE must_verify
)
SELECT role_kind, record_id, role_id, company_number, fetched_at,
       CASE WHEN old_verified_on IS NULL THEN 'verified' WHEN verified_on IS NULL THEN 'withdrawn'
            ELSE 'redated' END AS change,
       old_verified_on, verified_on AS new_verified_on
FROM compared WHERE old_verified_on IS DISTINCT FROM verified_on
