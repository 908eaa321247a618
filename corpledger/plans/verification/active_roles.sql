-- The latest record of each role that is active on the reporting date.
-- uses: role_records
SELECT *, DATE '2026-07-01' AS as_of,
       CASE WHEN verified_on <= as_of THEN 'verified' WHEN due_on < as_of THEN 'overdue'
            ELSE 'pending' END AS status,
       CASE WHEN 'shares-75-to-100' IN natures THEN 0.75 WHEN 'shares-50-to-75' IN natures THEN 0.5
            WHEN 'shares-25-to-50' IN natures THEN 0.25 ELSE 0 END::DOUBLE AS share
FROM (SELECT DISTINCT ON (role_kind, role_id) * FROM role_records ORDER BY fetched_at DESC, record_id DESC)
WHERE coalesce(started_on <= as_of, true) AND coalesce(ended_on > as_of, true)
