-- For the first of each month, the roles active then as they were known then.
-- uses: role_records
WITH calendar AS (
    SELECT unnest(generate_series(DATE '2025-08-01', DATE '2026-07-01', INTERVAL 1 MONTH))::DATE AS as_of
), known AS (
    SELECT DISTINCT ON (as_of, role_kind, role_id) *
    FROM calendar JOIN role_records ON timezone('UTC', fetched_at) < as_of
    ORDER BY fetched_at DESC, record_id DESC
)
SELECT *, CASE WHEN verified_on <= as_of THEN 'verified' WHEN due_on < as_of THEN 'overdue'
               ELSE 'pending' END AS status
FROM known WHERE coalesce(started_on <= as_of, true) AND coalesce(ended_on > as_of, true)
