-- uses: role_records, verification_changes, valid_profiles
WITH compared AS (
    SELECT *, row_number() OVER role AS record_no, lag(ended_on) OVER role AS old_ended_on
    FROM role_records WHERE must_verify
    WINDOW role AS (PARTITION BY role_kind, role_id ORDER BY fetched_at, record_id)
), role_events AS (
    SELECT role_kind, record_id, 'first_seen' AS event, started_on AS effective_on
    FROM compared WHERE record_no = 1
    UNION ALL
    SELECT role_kind, record_id, if(ended_on IS NULL, 'resumed', 'ended'), ended_on
    FROM compared WHERE ended_on IS DISTINCT FROM old_ended_on
    UNION ALL
    SELECT role_kind, record_id, change, new_verified_on FROM verification_changes
), events AS (
    SELECT company_number, fetched_at, role_kind AS subject, record_id AS source_id, role_id, event,
           full_name AS name, NULL::VARCHAR AS company_status, effective_on
    FROM role_events JOIN compared USING (role_kind, record_id)
    UNION ALL
    SELECT company_number, fetched_at, 'profile', snapshot_id, NULL, 'version', company_name,
           company_status, NULL
    FROM profile_snapshots LEFT JOIN valid_profiles ON raw = payload
)
SELECT company_number,
       row_number() OVER (PARTITION BY company_number
                          ORDER BY fetched_at, subject, source_id, event) AS event_no,
       * EXCLUDE (company_number)
FROM events
